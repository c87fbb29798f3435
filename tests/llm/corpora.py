"""Helpers for building and checking small synthetic test corpora."""

import random

import duckdb
import pyarrow.parquet as pq

from pairomics.sources.tables import table_path
from tests.helpers import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def make_corpus(spark, texts):
    """Build a documents DataFrame, using each text's list index as its ``doc_id``."""
    return frame(spark, DOCUMENTS_SCHEMA, list(enumerate(texts)))


def generate_text(seed, num_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def read_column_by_doc_id(data_dir, column="text", table_name="documents"):
    columns = pq.read_table(table_path(data_dir, table_name)).to_pydict()
    return dict(sorted(zip(columns["doc_id"], columns[column])))


def run_duckdb_query(statement, data_dir, *table_names):
    with duckdb.connect() as conn:
        for table_name in table_names:
            conn.register(table_name, pq.read_table(table_path(data_dir, table_name)))
        return conn.sql(statement).fetchall()


def assert_no_python_in_plans(spark, action):
    """Assert that no Spark query triggered by ``action`` has a Python operator in its physical plan."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    spark.range(1).collect()
    listener_bus.waitUntilEmpty()
    first_execution_id = status_store.executionsList().last().executionId() + 1
    action()
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        first_execution_id, status_store.executionsList().last().executionId() + 1
    )
    plans = [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]
    assert plans
    for operator in ("EvalPython", "InArrow", "InPandas"):
        assert not any(operator in plan for plan in plans)
