"""Regression tests that keep expensive operations out of the physical query plans."""

import re

import pyarrow.parquet as pq
import pytest
from pairomics.operators.motifs import get_latest_sequences
from pairomics.plans.catalog import QUERIES
from pairomics.sources.tables import read_table
from tests.helpers import get_final_plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.files.maxPartitionBytes": 150})


def test_latest_sequences_plan_does_not_aggregate_residues(spark, tables):
    plan = get_final_plan(
        get_latest_sequences(read_table(spark, tables, "protein_sequences"))
    )
    assert not re.search("Aggregate.*residues", plan)


@pytest.mark.parametrize("name", ["motif_interactions", "motif_fisher_enrichment"])
def test_motif_matching_does_not_use_python_udfs(spark, tables, name):
    assert not re.search(
        "EvalPython.*residues", get_final_plan(QUERIES[name](spark, tables))
    )
