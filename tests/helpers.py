"""Helpers for building small test tables and comparing results."""

import csv
import math
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairomics.plans import sql
from pairomics.sources.tables import SCHEMAS, table_path
from pairomics.workspace import new_scratch_path

NAN = float("nan")
INF = float("inf")


def make_arrow_table(schema, rows):
    """Build an Arrow table, padding short rows with nulls. ``schema`` is a table name or DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def append_table_file(data_dir, table_name, rows):
    """Append rows to a table in the data directory as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def collect_rows(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def read_csv_records(table_dir):
    """Read the records of a CSV table in part-file order."""
    records = []
    for part_path in sorted(table_dir.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def fetch_sql_rows(data_dir, query_name, hit_ids=None):
    """Run a named query in DuckDB and return its column names and rows.

    If ``hit_ids`` is given, exactly those row IDs are treated as significant.
    """
    statement = sql.build_statement(query_name)
    if hit_ids is not None:
        hit_expr = f"list_contains({sorted(hit_ids)}::BIGINT[], row_id) AS hit"
        statement = statement.replace("category != 'Nonsignificant' AS hit", hit_expr)
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.register(table_name, pq.read_table(table_path(data_dir, table_name)))
        result = conn.sql(statement)
        return result.columns, result.fetchall()


def fetch_sql_records(data_dir, query_name, hit_ids=None):
    columns, rows = fetch_sql_rows(data_dir, query_name, hit_ids)
    return [dict(zip(columns, row)) for row in rows]


def assert_csv_records(table_dir, expected):
    """Assert that a CSV table matches the ``expected`` records, ignoring order and extra columns."""

    def parse_value(text, value_types):
        if float in value_types and text:
            return float(text)
        return text

    def format_value(value):
        if isinstance(value, float):
            return value
        return (
            ""
            if value is None
            else str(value).lower() if type(value) is bool else str(value)
        )

    column_types = {
        name: {type(row[name]) for row in expected} for name in next(iter(expected), [])
    }
    assert_same_rows(
        [
            [parse_value(row[name], column_types[name]) for name in column_types]
            for row in read_csv_records(table_dir)
        ],
        [[format_value(row[name]) for name in column_types] for row in expected],
    )


def assert_same_rows(actual, expected, relative=1e-7, absolute=1e-9):
    """Assert that the rows match in any order, comparing floats within the given tolerances."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert len(actual_row) == len(expected_row)
        assert all(
            _is_close(a, b, relative, absolute)
            for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 5) for value in row if isinstance(value, float)]


def _is_close(a, b, relative, absolute):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=relative, abs_tol=absolute)
    return a == b


def list_intermediate_files(spark):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    return set(scratch_dir.rglob("*.parquet"))


def get_current_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df):
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return get_current_plan(df)
