"""Combine network, expression, pathway and sequence evidence for hub proteins."""

from pyspark.sql import DataFrame

from pairomics.functions.expressions import aggregate_by
from pairomics.operators.motifs import KINASE_MOTIFS, count_motifs, get_latest_sequences
from pairomics.operators.skew import skew_join
from pairomics.settings import STUDY_KEYS, Keys


def profile_targets(
    hubs: DataFrame,
    genes: DataFrame,
    pathways: DataFrame,
    sequences: DataFrame,
    by: Keys = STUDY_KEYS,
) -> DataFrame:
    """Annotate each hub with its ``log2fc``, the top-ranked pathway containing it, and the
    number of ``kinase_sites`` in its sequence. Missing annotations are null.
    """
    join_keys = [*by, "node"]
    best_pathway = aggregate_by(
        pathways.selectExpr("*", "explode(split(genes, ';')) AS node"),
        join_keys,
        pathway="min_by(struct(organism, term, p_adjusted), rank)",
    )
    latest_sequences = get_latest_sequences(sequences, hubs.selectExpr("node AS gene"))
    site_counts = count_motifs(latest_sequences, KINASE_MOTIFS).selectExpr(
        "gene AS node",
        "aggregate(counts, 0L, (total, hits) -> total + hits) AS kinase_sites",
    )
    fold_changes = genes.selectExpr(*by, "gene AS node", "min_log2fc AS log2fc")
    annotated = hubs.join(fold_changes, join_keys, "left").join(
        best_pathway, join_keys, "left"
    )
    return skew_join(annotated, site_counts, ["node"], "left").select(
        *hubs.columns, "log2fc", "pathway.*", "kinase_sites"
    )
