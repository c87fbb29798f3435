"""Incrementally apply revisions to stored intensities and results.

Both jobs are idempotent: a rerun, even after an interruption, produces the same table as a first
run on the same input. They write only what has changed, and skip the write if nothing has.
"""

from pyspark.sql import DataFrame

from pairomics.functions.expressions import quoted
from pairomics.operators.calls import rank_significant, significant
from pairomics.operators.differential import differential_expression
from pairomics.operators.revisions import (
    apply_revisions,
    get_latest_revisions,
    filter_newer_revisions,
    study_versions,
)
from pairomics.operators.skew import skew_join
from pairomics.settings import (
    DEFAULT_CUTOFFS,
    DEFAULT_DESIGN,
    STUDY_KEYS,
    Cutoffs,
    Design,
)
from pairomics.sources.expression import coerce_numeric
from pairomics.sources.keyed_table import KeyedTable
from pairomics.sources.results import ResultFolder
from pairomics.workspace import materialize, temporary_tables


def merge_revisions(
    intensities: DataFrame,
    revisions: DataFrame,
    results: ResultFolder,
    design: Design = DEFAULT_DESIGN,
) -> DataFrame:
    """Upsert ``revisions`` into the stored ``intensities`` table, and return its active rows.

    Rows and revisions may arrive in any order over any number of runs. New rows are inserted. Each
    row tracks its latest revision, even once withdrawn, so an older revision never overwrites it.
    """
    columns = ["row_id", "study_id", "protein_id", "gene", *map(quoted, design.samples)]
    latest = coerce_numeric(get_latest_revisions(revisions), design.samples)
    latest = latest.select(*columns, "revision_id", "revised_at", "withdrawn")
    table = KeyedTable(
        results.spark, results.location("intensities"), ["row_id"], latest.schema
    )
    base_rows = coerce_numeric(intensities, design.samples).select(*columns)
    base_rows = base_rows.unionByName(latest.limit(0), allowMissingColumns=True)
    if table.exists():
        known_ids = table.read().select("row_id").union(latest.select("row_id"))
        new_rows = base_rows.join(known_ids, "row_id", "left_anti")
    else:
        table.upsert(base_rows)
        new_rows = base_rows.limit(0)
    with temporary_tables(results.spark):
        changes = materialize(
            filter_newer_revisions(latest, table.read()).unionByName(new_rows)
        )
        if not changes.isEmpty():
            table.upsert(changes)
    return table.read().filter("withdrawn IS NOT TRUE").select(*columns, "revision_id")


def refresh_significant_proteins(
    intensities: DataFrame,
    revisions: DataFrame,
    results: ResultFolder,
    design: Design = DEFAULT_DESIGN,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the stored ``ranked_proteins`` table, and return it.

    The first run stores the ranked hits of ``intensities``. ``revisions`` holds the full revision
    history of those rows. ``study_versions`` records the input version each study was tested on, so
    only studies with new rows or new revisions are retested and rewritten.
    """

    def compute_ranked_hits(df: DataFrame) -> DataFrame:
        hits = significant(differential_expression(df, design), cutoffs)
        hits = materialize(
            hits.select("row_id", "study_id", "protein_id", "log2fc", "p_value")
        )
        return rank_significant(hits)

    schema = intensities.selectExpr(
        "row_id",
        "study_id",
        "0L AS rank",
        "protein_id",
        "0d AS log2fc",
        "0d AS p_value",
    ).schema
    table = KeyedTable(
        results.spark, results.location("ranked_proteins"), STUDY_KEYS, schema
    )
    current_versions = study_versions(intensities, revisions)
    # Versions are written after the results, so a failure in between only repeats some work.
    version_table = KeyedTable(
        results.spark,
        results.location("study_versions"),
        STUDY_KEYS,
        current_versions.schema,
    )
    with temporary_tables(results.spark):
        if not table.exists():
            table.upsert(compute_ranked_hits(intensities))
            version_table.upsert(study_versions(intensities, revisions.limit(0)))
        stale_studies = materialize(
            current_versions.join(
                version_table.read(), current_versions.columns, "left_anti"
            )
        )
        if not stale_studies.isEmpty():
            revised = skew_join(
                apply_revisions(intensities, revisions),
                stale_studies,
                STUDY_KEYS,
                "left_semi",
            )
            table.upsert(compute_ranked_hits(revised), replacing=stale_studies)
            version_table.upsert(stale_studies)
    return table.read()
