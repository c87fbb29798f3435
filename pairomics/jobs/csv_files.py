"""Differential expression analysis of CSV files that may contain malformed records."""

from pyspark.sql import DataFrame

from pairomics.functions.expressions import add_columns
from pairomics.operators.differential import differential_expression
from pairomics.settings import DEFAULT_DESIGN, Design
from pairomics.sources.expression import load_expression
from pairomics.sources.results import ResultFolder


def analyze_csv_files(
    path: str, results: ResultFolder, design: Design = DEFAULT_DESIGN, **options: str
) -> DataFrame:
    """Return one row per record under ``path``, with its columns, paired test and ``status``.

    A malformed record is ``quarantined`` instead of ``ok``, and keeps only its ``row_id``, the raw
    id string (``record_id``) and its ``problem``. Its source file and raw text are written to
    ``quarantined_records``, and per-file counts to ``record_counts``.
    """
    loaded = load_expression(results.spark, path, design, "csv", **options)
    results.write_csv(
        quarantined_records=loaded.quarantined, record_counts=loaded.counts
    )
    tested = differential_expression(loaded.intensities, design)
    tested = add_columns(
        tested, record_id="string(row_id)", problem="string(NULL)", status="'ok'"
    )
    quarantined = add_columns(
        loaded.quarantined.drop("file", "text"), status="'quarantined'"
    )
    return tested.unionByName(quarantined, allowMissingColumns=True)
