"""CSV reader that supports multiline quoted fields and splits large files across tasks.

A malformed record is returned with an error reason and does not affect other records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairomics.functions.expressions import add_columns, literal, aggregate_by
from pairomics.functions.text import (
    split_csv_fields,
    has_text_after_quote,
    has_unclosed_quote,
    is_not_blank,
    trim_whitespace,
    strip_bom,
    strip_carriage_return,
)
from pairomics.operators.skew import skew_join
from pairomics.settings import InvalidInput
from pairomics.sources.csv_boundaries import assemble_records, add_quote_flags
from pairomics.sources.csv_headers import merge_headers, get_shared_header
from pairomics.sources.text_files import read_placed_lines
from pairomics.workspace import materialize


def read_records(
    spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8"
) -> tuple[list[str], DataFrame]:
    """Read the header and records of the CSV files under ``path``, which must share one header.

    Each record has ``place``, ``text``, ``fields`` and ``problem``, which is null, ``stray_quote``
    or ``surplus_fields``. A record with a stray quote ends on the line containing that quote.
    Blank lines are skipped.
    """
    headers, records = _read_headers_and_records(spark, path, sep, encoding)
    header = get_shared_header(headers)
    return header, add_columns(
        records, problem=record_problem_sql("text", "fields", str(len(header)), sep)
    )


def read_records_by_name(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    all_or_none: Sequence[str] = (),
    sep: str = ",",
    encoding: str = "UTF-8",
) -> tuple[list[str], DataFrame]:
    """Read records like :func:`read_records`, merging differing headers by column name.

    A field is null if its file lacks the column. If the column is in ``required`` or ``all_or_none``,
    all records in that file are flagged as ``missing_columns``. Other files are unaffected.
    """
    headers, records = _read_headers_and_records(spark, path, sep, encoding)
    header, layouts = merge_headers(headers, required, all_or_none)
    return header, skew_join(
        records.withColumnRenamed("fields", "own"), layouts, ["file"]
    ).selectExpr(
        "place",
        "file",
        "text",
        "transform(picks, at -> get(own, at)) AS fields",
        f"IF(usable, {record_problem_sql('text', 'own', 'width', sep)}, 'missing_columns') AS problem",
    )


def _read_headers_and_records(
    spark: SparkSession, path: str, sep: str, encoding: str
) -> tuple[DataFrame, DataFrame]:
    if len(sep) != 1 or encoding.upper() not in ("UTF-8", "ISO-8859-1"):
        raise InvalidInput(
            "CSV files need a one-character separator, and UTF-8 or ISO-8859-1"
        )
    decode_sql = "make_valid_utf8(text)"
    if encoding.upper() != "UTF-8":
        decode_sql = f"decode(binary(text), {literal(encoding)})"
    lines = read_placed_lines(spark, path).selectExpr("place", f"{decode_sql} AS text")
    records = assemble_records(materialize(add_quote_flags(lines, sep)))
    records = records.selectExpr("place", f"{strip_bom('text')} AS text").filter(
        is_not_blank("text")
    )
    records = add_columns(
        records.selectExpr(
            "place", "place.file", f"{strip_carriage_return('text')} AS text"
        ),
        fields=split_csv_fields("text", sep),
    )

    # Aggregate the line number first: a numeric min needs no sort, but a struct min would sort all records.
    first_positions = aggregate_by(
        records.select("place.*"), ["file", "split"], line="min(line)"
    )
    first_positions = aggregate_by(
        first_positions, ["file"], place="min(struct(file, split, line))"
    ).select("place")
    header_records = records.select("place", "text").join(
        materialize(first_positions), "place", "left_semi"
    )
    names_sql = (
        f"transform({split_csv_fields('text', sep)}, name -> {trim_whitespace('name')})"
    )
    headers = materialize(header_records.selectExpr("place", f"{names_sql} AS names"))
    return headers, records.join(headers, "place", "left_anti")


def record_problem_sql(
    text: str, fields: str, expected_count: str, sep: str = ","
) -> str:
    """Build a SQL expression for a record's error reason, which is null for a valid record.

    ``expected_count`` is the number of header fields. A stray quote can appear closed by the next
    field's opening quote, which hides the separators between them and leaves too few fields.
    """
    has_merged_fields = (
        f"size({fields}) < {expected_count} AND {has_text_after_quote(text, sep)}"
    )
    return f"""CASE WHEN {has_unclosed_quote(text, sep)} OR {has_merged_fields} THEN 'stray_quote'
        WHEN size({fields}) > {expected_count} THEN 'surplus_fields' END"""
