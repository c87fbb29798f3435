import pytest

import corpus_pipeline
from pairomics.llm import queries
from pairomics.llm.decontamination import find_contamination
from pairomics.llm.exact_copies import find_exact_duplicates
from pairomics.llm.mixing import build_mix_report
from pairomics.llm.simhash import find_near_duplicates
from pairomics.sources.tables import table_path
from pairomics.workspace import materialize
from tests.helpers import list_intermediate_files, collect_rows


@pytest.fixture
def data_dir(spark, sample_dir, tmp_path):
    """Write the sample tables, adding synthetic near-duplicates that differ by a trailing space."""
    tables = {
        name: queries.read(spark, sample_dir, name) for name in ("labels", "benchmark")
    }
    docs = queries.read(spark, sample_dir).select("doc_id", "text", "source")
    near_duplicates = docs.filter("doc_id < 20").selectExpr(
        "-1 - doc_id", "concat(text, ' ')", "source"
    )
    for name, df in {**tables, "documents": docs.union(near_duplicates)}.items():
        df.write.parquet(table_path(tmp_path, name))
    return str(tmp_path)


def test_each_stage_output_matches_operator_report(spark, data_dir):
    benchmark = queries.read(spark, data_dir, "benchmark")
    report_fns = [
        lambda docs: queries.toxicity_scores(spark, data_dir).filter("predicted = 0"),
        lambda docs: find_exact_duplicates(docs).filter("kept"),
        lambda docs: find_near_duplicates(docs).filter("kept"),
        lambda docs: find_contamination(docs, benchmark).documents.filter(
            "NOT contaminated"
        ),
    ]
    docs = queries.read(spark, data_dir)
    for (_, stage), report_fn in zip(corpus_pipeline.STAGES, report_fns):
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert sorted(collect_rows(filtered_df, "doc_id")) == sorted(
            collect_rows(report_fn(docs), "doc_id")
        )
        assert 0.8 * docs.count() < filtered_df.count() < docs.count()
        assert filtered_df.exceptAll(docs).isEmpty()
        docs = filtered_df

    expected_df = build_mix_report(docs, queries.MIX_CONFIG).selectExpr(
        "explode(positions)", "doc_id"
    )
    files_before = list_intermediate_files(spark)
    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert (
        len({file.parent for file in list_intermediate_files(spark) - files_before})
        == 1
    )
    assert sorted(collect_rows(mixed_df, "position", "doc_id")) == sorted(
        collect_rows(expected_df)
    )
