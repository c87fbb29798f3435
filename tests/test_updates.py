"""Tests that stored tables reach the same state regardless of batching, order or interruptions."""

import os
import random

import pyarrow.parquet as pq
import pytest

from pairomics.jobs.revisions import merge_revisions, refresh_significant_proteins
from pairomics.plans.catalog import QUERIES
from pairomics.sources.keyed_table import KeyedTable
from pairomics.sources.results import ResultFolder
from pairomics.sources.tables import read_table, table_path
from tests.awkward_tables import REVISIONS
from tests.helpers import (
    append_table_file,
    make_arrow_table,
    assert_same_rows,
    frame,
    collect_rows,
    fetch_sql_rows,
)

STREAMS = {
    "stream_differential": ("protein_intensities", []),
    "stream_daily_summary": ("protein_intensities", []),
    "stream_pathway_overlap": ("protein_intensities", ["gene_sets"]),
    "stream_revision_upsert": ("intensity_revisions", ["protein_intensities"]),
    "stream_edge_upsert": ("interactions", []),
}


def read_table_rows(data_dir, name):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def test_later_revisions_read_original_calls_from_state(spark, tmp_path, tables):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    append_table_file(
        input_dir, "protein_intensities", read_table_rows(tables, "protein_intensities")
    )
    append_table_file(input_dir, "intensity_revisions", REVISIONS[:1])
    QUERIES["stream_revision_upsert"](spark, str(input_dir), str(output_dir))

    # Corrupt both tables so that any read fails, preserving file names, sizes and timestamps.
    for path in [
        *input_dir.glob("protein_intensities.parquet/*"),
        *output_dir.glob("original_calls/*/part-*"),
    ]:
        original_stat = path.stat()
        path.write_bytes(bytes(original_stat.st_size))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    append_table_file(input_dir, "intensity_revisions", REVISIONS[1:])
    result_df = QUERIES["stream_revision_upsert"](
        spark, str(input_dir), str(output_dir)
    )
    assert_same_rows(
        collect_rows(result_df), fetch_sql_rows(tables, "stream_revision_upsert")[1]
    )


def test_source_change_with_same_row_count_refreshes_original_calls(
    spark, tmp_path, tables
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    rows = read_table_rows(tables, "protein_intensities")
    unmatched_ids = {revision[1] for revision in REVISIONS} - {row[0] for row in rows}
    ids = [*unmatched_ids, *(row[0] for row in rows)]
    append_table_file(
        input_dir, "protein_intensities", [(n, *row[1:]) for n, row in zip(ids, rows)]
    )
    append_table_file(input_dir, "intensity_revisions", REVISIONS)
    initial_df = QUERIES["stream_revision_upsert"](
        spark, str(input_dir), str(output_dir)
    )
    assert unmatched_ids and initial_df.filter("original_category IS NULL").isEmpty()

    (path,) = input_dir.glob("protein_intensities.parquet/*")
    pq.write_table(make_arrow_table("protein_intensities", rows), path)
    result_df = QUERIES["stream_revision_upsert"](
        spark, str(input_dir), str(output_dir)
    )
    assert_same_rows(
        collect_rows(result_df), fetch_sql_rows(tables, "stream_revision_upsert")[1]
    )


@pytest.mark.parametrize("name", ["revision_merge", "refresh_revised_studies"])
def test_rerun_ingests_new_rows_and_is_noop_for_unchanged_input(
    spark, tmp_path, tables, name
):
    rows = read_table_rows(tables, "protein_intensities")
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for new_rows, new_revisions in [
        (rows[1::3], REVISIONS[2:6]),
        (rows[0::3], REVISIONS),
        (rows[2::3], []),
    ]:
        append_table_file(input_dir, "protein_intensities", new_rows)
        append_table_file(input_dir, "intensity_revisions", new_revisions)
        QUERIES[name](spark, str(input_dir), str(output_dir))
    files_before = set(output_dir.rglob("*"))
    assert_same_rows(
        collect_rows(QUERIES[name](spark, str(input_dir), str(output_dir))),
        fetch_sql_rows(tables, name)[1],
    )
    assert set(output_dir.rglob("*")) == files_before


def test_merge_revisions_is_order_independent_and_idempotent(spark, tmp_path, tables):
    intensities_df = read_table(spark, tables, "protein_intensities")
    newer = [REVISIONS[n] for n in (0, 4, 6, 7)]
    older = [REVISIONS[n] for n in (2, 3, 5, 8, 9)]
    for batch in (newer, older, older):
        revisions_df = frame(spark, "intensity_revisions", batch)
        merged_df = merge_revisions(
            intensities_df, revisions_df, ResultFolder(spark, tmp_path)
        )
    assert_same_rows(
        collect_rows(merged_df), fetch_sql_rows(tables, "revision_merge")[1]
    )


def test_refresh_rewrites_only_affected_studies(spark, tmp_path, tables):
    intensities_df = read_table(spark, tables, "protein_intensities")
    for batch in (REVISIONS[2:6], REVISIONS):
        revisions_df = frame(spark, "intensity_revisions", batch)
        result_df = refresh_significant_proteins(
            intensities_df, revisions_df, ResultFolder(spark, tmp_path)
        )
    assert_same_rows(
        collect_rows(result_df), fetch_sql_rows(tables, "refresh_revised_studies")[1]
    )
    rewritten_df = spark.read.parquet(str(tmp_path / "ranked_proteins" / "changes"))
    assert (6,) in collect_rows(result_df, "study_id")
    assert set(collect_rows(rewritten_df, "study_id")) == {(1,), (2,), (7,), (8,), (9,)}


def test_keyed_table_matches_reference_dict_across_upserts_and_compactions(
    spark, tmp_path
):
    rng = random.Random(6)
    schema = "key int, value int"
    table = KeyedTable(
        spark, str(tmp_path), ["key"], frame(spark, schema, []).schema, 2
    )
    assert not table.exists() and collect_rows(table.read()) == []

    expected = {}
    for step in range(10):
        updates = {
            key: [(key, step)] * rng.randint(0, 2) for key in rng.sample(range(6), 3)
        }
        expected |= updates
        keys_df = frame(spark, "key int", [(key,) for key in updates])
        table.upsert(frame(spark, schema, sum(updates.values(), [])), replacing=keys_df)
        assert sorted(collect_rows(table.read())) == sorted(sum(expected.values(), []))
    assert len(list((tmp_path / "snapshots").iterdir())) == 2
    assert len(list((tmp_path / "changes").iterdir())) == 3


def test_keyed_table_ignores_uncommitted_write(spark, tmp_path):
    first_df, second_df = (
        frame(spark, "key int, value int", [(1, value)]) for value in (1, 2)
    )
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(first_df)
    # Simulate a truncated Parquet file left by an interrupted write.
    (tmp_path / "changes" / "_version=2").mkdir(parents=True)
    (tmp_path / "changes" / "_version=2" / "part-0.parquet").write_bytes(b"PAR1")
    assert collect_rows(table.read()) == [(1, 1)]
    table.upsert(second_df)
    assert collect_rows(table.read()) == [(1, 2)]
