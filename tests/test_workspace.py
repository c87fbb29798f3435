from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pairomics.session import run_concurrently, ensure_parallelism
from pairomics.workspace import materialize, run_steps, get_shared_dir, temporary_tables
from tests.helpers import list_intermediate_files, collect_rows


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def make_fake_cluster_session(conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    configured_session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_cluster_session({}))


def test_temporary_tables_removes_only_tables_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temp_table_dir = get_input_dir(materialize(outer_df))
        assert temp_table_dir.is_relative_to(urlparse(get_shared_dir(spark)).path)
    assert not temp_table_dir.exists()
    assert outer_df.count() == 3


def test_run_steps_keeps_only_input_and_latest_result(spark):
    input_df = materialize(spark.range(4))
    initial_files = list_intermediate_files(spark)
    stale_dirs_per_step = []

    def double_ids(df):
        stale_dirs_per_step.append(
            {file.parent for file in list_intermediate_files(spark) - initial_files}
            - {get_input_dir(df)}
        )
        return materialize(df).selectExpr("2 * id AS id")

    result_df = run_steps(input_df, [double_ids] * 3)
    assert stale_dirs_per_step == [set()] * 3
    assert {file.parent for file in list_intermediate_files(spark) - initial_files} == {
        get_input_dir(result_df)
    }
    assert sorted(collect_rows(result_df)) == [(0,), (8,), (16,), (24,)]
    assert input_df.count() == 4


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_concurrent_temporary_table_scopes_are_isolated(spark):
    barrier = Barrier(2, timeout=60)

    def exit_scope_early():
        with temporary_tables(spark):
            barrier.wait()
            barrier.wait()
        barrier.wait()

    def count_after_other_scope_exits():
        barrier.wait()
        with temporary_tables(spark):
            df = materialize(spark.range(3))
            barrier.wait()
            barrier.wait()
            return df.count()

    assert run_concurrently(spark, exit_scope_early, count_after_other_scope_exits) == [
        None,
        3,
    ]


def test_ensure_parallelism_repartitions_only_underpartitioned_scans(
    spark, sample_dir, configure
):
    single_file_df = spark.read.parquet(f"{sample_dir}/protein_intensities.parquet")
    assert ensure_parallelism(single_file_df, "row_id") is not single_file_df
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    assert ensure_parallelism(single_file_df, "row_id") is single_file_df
