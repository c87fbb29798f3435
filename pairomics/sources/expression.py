"""Load and validate protein intensity tables from Parquet or CSV."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pairomics.functions.expressions import literal, quoted, aggregate_by
from pairomics.functions.numeric import finite
from pairomics.functions.text import BYTE_ORDER_MARK, WHITESPACE, parse_decimal
from pairomics.operators.ranking import rank_within
from pairomics.settings import DEFAULT_DESIGN, Design, InvalidInput
from pairomics.sources.csv_records import read_records, read_records_by_name
from pairomics.sources.text_files import number_in_file_order
from pairomics.workspace import materialize

_log = logging.getLogger(__name__)

_QUARANTINE_SCHEMA = (
    "row_id bigint, record_id string, file string, problem string, text string"
)

# Allowed values for each CSV option, default first. None means the value is not validated here.
_CSV_OPTIONS = {
    "sep": None,
    "encoding": None,
    "decimal": (".", ","),
    "columns": ("same", "by_name"),
    "studies": ("by_column", "by_file"),
}


class LoadedTable(NamedTuple):
    """The result of a load: valid ``intensities``, ``quarantined`` CSV records and row ``counts``.

    A quarantined record has its ``row_id``, the unparsed ID (``record_id``), its ``file``, its
    ``problem`` and its full ``text``. The counts are ``loaded`` and ``quarantined`` per ``file``.
    """

    intensities: DataFrame
    quarantined: DataFrame
    counts: DataFrame


def read_expression(
    spark: SparkSession,
    path: str,
    design: Design = DEFAULT_DESIGN,
    file_format: str | None = None,
    **options: str,
) -> DataFrame:
    """Read intensities with :func:`load_expression`, raising ``InvalidInput`` on any bad record."""
    loaded = load_expression(spark, path, design, file_format, **options)
    if bad_record := loaded.quarantined.first():
        raise InvalidInput(
            f"{bad_record.problem} in {bad_record.file}: {bad_record.text[:200]}"
        )
    return loaded.intensities


def load_expression(
    spark: SparkSession,
    path: str,
    design: Design = DEFAULT_DESIGN,
    file_format: str | None = None,
    **options: str,
) -> LoadedTable:
    """Read intensities, validate the schema and cast the replicate columns to double.

    The format defaults to CSV if the path ends in ``.csv`` or ``.csv.gz``, otherwise Parquet. CSV
    accepts the ``options`` ``sep`` and ``encoding``, and quoted fields may contain line breaks. A
    record is quarantined if it has a ``stray_quote``, ``surplus_fields`` that may have shifted its
    values, or a non-integer ID (``bad_id``). Column matching ignores case and surrounding
    whitespace, and other columns pass through. A table without ``study_id`` is treated as one
    study. If ``row_id`` is missing, rows are numbered in file order.

    Additional options support CSV files from mixed sources. ``decimal=","`` parses ``23,4`` as a
    number and treats values containing a period, which may be a thousands separator, as null.
    ``columns="by_name"`` allows reordered and extra columns, and quarantines the records of a file
    with ``missing_columns``. Without it, mismatched headers are rejected. ``studies="by_file"`` uses
    each file's path as its ``study_id``.
    """
    is_csv = str(path).lower().rstrip("/").endswith((".csv", ".csv.gz"))
    if file_format == "csv" or is_csv and not file_format:
        return _load_csv(spark, str(path), design, options)

    df = normalize_column_names(
        spark.read.load(str(path), file_format or "parquet", **options), design
    )
    require_columns(df, design)
    if "row_id" not in df.columns:
        df = materialize(number_in_file_order(df, (), "row_id"))
    empty_quarantine = spark.sql(
        f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{_QUARANTINE_SCHEMA}>>)) LIMIT 0"
    )
    counts = aggregate_by(
        df, [], file=literal(str(path)), loaded="count(*)", quarantined="0L"
    )
    return LoadedTable(_conform_schema(df, design), empty_quarantine, counts)


def _read_csv(
    spark: SparkSession, path: str, design: Design, options: dict
) -> tuple[list[str], DataFrame]:
    if unknown := options.keys() - _CSV_OPTIONS.keys():
        raise InvalidInput(f"unknown CSV options: {', '.join(sorted(unknown))}")
    for name, value in options.items():
        if (choices := _CSV_OPTIONS[name]) and value not in choices:
            raise InvalidInput(
                f"the CSV option {name} must be {' or '.join(map(repr, choices))}"
            )
    dialect = {name: options[name] for name in ("sep", "encoding") if name in options}
    if options.get("columns") != "by_name":
        return read_records(spark, path, **dialect)
    id_columns = (
        ["row_id"] if options.get("studies") == "by_file" else ["row_id", "study_id"]
    )
    return read_records_by_name(
        spark, path, ("gene", *design.samples), id_columns, **dialect
    )


def _load_csv(
    spark: SparkSession, path: str, design: Design, options: dict
) -> LoadedTable:
    header, records = _read_csv(spark, path, design, options)
    field_exprs = [f"nullif(get(fields, {index}), '')" for index in range(len(header))]
    normalized_df = normalize_column_names(
        records.selectExpr(*field_exprs).toDF(*header), design
    )
    require_columns(normalized_df, design)

    columns: dict[str, str] = {}
    for index, (name, expr) in enumerate(zip(normalized_df.columns, field_exprs)):
        is_valid_name = name and name.lower() not in map(str.lower, columns)
        columns[name if is_valid_name else f"{name}_{index}"] = expr
    if options.get("studies") == "by_file":
        columns["study_id"] = "file"
    if options.get("decimal") == ",":
        columns |= {
            name: f"translate({columns[name]}, ',.', '.,')" for name in design.samples
        }
    if "row_id" not in columns:
        records, columns = rank_within(records, (), ["place"]), {
            "row_id": "rank",
            **columns,
        }
    problem_sql = f"nvl(problem, IF(try_cast({columns['row_id']} AS BIGINT) IS NULL, 'bad_id', NULL))"
    # Materialize so that parsing and row numbering run only once for all downstream steps.
    parsed = materialize(
        records.withColumn("problem", F.expr(problem_sql)).selectExpr(
            f"struct({', '.join(f'{expr} {quoted(name)}' for name, expr in columns.items())}) line",
            "file",
            "problem",
            "IF(problem IS NULL, NULL, text) AS text",
        )
    )
    quarantined = parsed.filter("problem IS NOT NULL").selectExpr(
        "try_cast(line.row_id AS BIGINT) AS row_id",
        "string(line.row_id) AS record_id",
        "file",
        "problem",
        "text",
    )
    if quarantined_count := quarantined.count():
        _log.warning("%d damaged records of %s are set aside", quarantined_count, path)
    counts = aggregate_by(
        parsed,
        ["file"],
        loaded="count_if(problem IS NULL)",
        quarantined="count(problem)",
    )
    valid_df = parsed.filter("problem IS NULL").select("line.*")
    return LoadedTable(_conform_schema(valid_df, design), quarantined, counts)


def _conform_schema(df: DataFrame, design: Design) -> DataFrame:
    defaults = {"study_id": "1L", "protein_id": "string(NULL)"}
    missing_columns = {
        name: F.expr(value)
        for name, value in defaults.items()
        if name not in df.columns
    }
    df = df.withColumns({"row_id": F.expr("bigint(row_id)"), **missing_columns})
    return coerce_numeric(df, design.samples)


def normalize_column_names(df: DataFrame, design: Design = DEFAULT_DESIGN) -> DataFrame:
    """Strip whitespace and BOMs from column names, and give known columns their canonical case."""
    known_columns = ("row_id", "study_id", "protein_id", "gene", *design.samples)
    canonical_names = {name.lower(): name for name in known_columns}
    stripped = [name.strip(WHITESPACE + BYTE_ORDER_MARK) for name in df.columns]
    return df.toDF(*(canonical_names.get(name.lower(), name) for name in stripped))


def require_columns(df: DataFrame, design: Design = DEFAULT_DESIGN) -> None:
    """Raise ``InvalidInput`` if the gene column or a replicate column is missing or duplicated."""
    required = ("gene", *design.samples)
    if missing := [name for name in required if name not in df.columns]:
        raise InvalidInput(f"missing columns: {', '.join(missing)}")
    if duplicates := [name for name in required if df.columns.count(name) > 1]:
        raise InvalidInput(f"repeated columns: {', '.join(duplicates)}")


def require_rows(df: DataFrame) -> None:
    """Raise ``InvalidInput`` if the DataFrame is empty."""
    if df.isEmpty():
        raise InvalidInput("the table has no rows")


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the columns to double. Non-numeric and non-finite values become null; no rows are dropped."""

    def to_double_sql(name: str) -> str:
        if isinstance(df.schema[name].dataType, NumericType):
            return finite(f"double({quoted(name)})")
        return parse_decimal(f"string({quoted(name)})")

    return df.withColumns({name: F.expr(to_double_sql(name)) for name in columns})
