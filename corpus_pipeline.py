"""Pipeline that turns raw documents into a training mix.

Every stage takes a session, the previous stage's output, and the data folder that holds the
lookup tables. All but the last return a subset of their input rows, with all columns unchanged.
Null texts are treated as empty, rows with a null or duplicate id are processed like any other, and
empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pairomics.llm.decontamination import drop_contaminated
from pairomics.llm.exact_copies import drop_exact_duplicates
from pairomics.llm.mixing import mix
from pairomics.llm.queries import MIX_CONFIG, read, toxicity_model
from pairomics.llm.simhash import drop_near_duplicates
from pairomics.llm.toxicity import drop_toxic
from pairomics.workspace import run_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the folder's labelled documents."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain text from the folder's benchmark."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, with its ``epoch`` and ``position``."""
    return mix(docs, MIX_CONFIG)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents.

    Each stage's output is materialized as Parquet and deleted once the next stage has finished.
    """
    steps = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_steps(read(spark, sf_dir), steps)
