"""Read result tables exported from an enrichment service or written by this library.

Reports store a term's overlap as ``k/n``. Spreadsheets auto-convert ``3/12`` to a date and save it
as ``12-Mar`` or ``3-Dec``, depending on the locale. These overlaps are restored by using the number
of listed genes to identify ``k``. Values converted to a month and year, such as ``Mar-45``, have
lost the century digits and are not restored.
"""

from pyspark.sql import DataFrame, SparkSession

from pairomics.functions.expressions import array_literal, add_columns, literal
from pairomics.functions.text import parse_decimal, split_symbols, trim_whitespace
from pairomics.operators.enrichment import parse_overlap
from pairomics.settings import InvalidInput
from pairomics.sources.csv_records import read_records_by_name

# Accepted header names for each output column, in lowercase.
HEADER_ALIASES = {
    "report": ("study", "study_id"),
    "library": ("gene_set", "library"),
    "term": ("term",),
    "overlap_text": ("overlap", "overlap_text"),
    "p_value": ("p-value", "p_value"),
    "p_adjusted": ("adjusted p-value", "p_adjusted"),
    "genes": ("genes",),
}
_REQUIRED_COLUMNS = ("term", "overlap_text", "p_adjusted")

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_OVERLAP_PATTERN = r"\A\d+ */ *\d+\z"
_DATE_PATTERN = (
    r"\A(?:(\d\d?)-([a-z]{3})|(\d\d?)[/.](\d\d?)[/.]\d{4}|\d{4}-(\d\d)-(\d\d))\z"
)


def read_term_reports(
    spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8"
) -> DataFrame:
    """Return one row per record, with the ``HEADER_ALIASES`` columns, ``observed`` and ``term_size``.

    ``report`` falls back to the source file if there is no study column. ``restored`` flags overlaps
    recovered from dates. Invalid records keep their ``file`` and ``text`` and have ``problem`` set to
    the CSV parsing error, ``no_term``, ``bad_overlap`` or ``bad_p_value``. Header names and column
    order may differ between files.
    """
    header, records = read_records_by_name(
        spark, path, ["term"], sep=sep, encoding=encoding
    )
    header_indexes = {name.lower(): i for i, name in reversed(list(enumerate(header)))}
    field_exprs = {
        name: f"nullif({trim_whitespace(f'get(fields, {i})')}, '')"
        for name, i in header_indexes.items()
    }
    candidates = {
        column: [field_exprs[alias] for alias in aliases if alias in field_exprs]
        for column, aliases in HEADER_ALIASES.items()
    }
    if missing := [
        HEADER_ALIASES[column][0]
        for column in _REQUIRED_COLUMNS
        if not candidates[column]
    ]:
        raise InvalidInput(f"missing columns: {', '.join(missing)}")
    candidates["report"].append("file")
    column_exprs = {
        name: f"coalesce({', '.join([*candidates[name], 'string(NULL)'])})"
        for name in HEADER_ALIASES
    }
    column_exprs |= {
        name: parse_decimal(column_exprs[name]) for name in ("p_value", "p_adjusted")
    }

    terms = parse_overlap(_restore_overlaps(add_columns(records, **column_exprs)))
    is_valid_overlap = f"overlap_text RLIKE {literal(_OVERLAP_PATTERN)} AND observed <= term_size AND term_size > 0"
    problem_expr = f"""CASE WHEN problem IS NOT NULL THEN problem WHEN term IS NULL THEN 'no_term'
        WHEN ({is_valid_overlap}) IS NOT TRUE THEN 'bad_overlap'
        WHEN (p_adjusted BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_p_value' END AS problem"""
    return terms.selectExpr(
        *HEADER_ALIASES,
        "observed",
        "term_size",
        "restored",
        "file",
        problem_expr,
        "text",
    )


def _restore_overlaps(terms: DataFrame) -> DataFrame:
    date_parts = f"split(regexp_replace(lower(written), {literal(_DATE_PATTERN)}, '$1$3$5 $2$4$6'), ' ')"
    parsed_part = (
        f"nvl(try_cast(part AS BIGINT), array_position({array_literal(_MONTHS)}, part))"
    )
    return add_columns(
        terms.withColumnRenamed("overlap_text", "written"),
        _day=f"IF(lower(written) RLIKE {literal(_DATE_PATTERN)}, transform({date_parts}, part -> {parsed_part}), NULL)",
        restored=f"nvl(nullif(array_min(_day), 0) = array_size({split_symbols('genes')}), false)",
        overlap_text="IF(restored, concat(array_min(_day), '/', array_max(_day)), written)",
    )
