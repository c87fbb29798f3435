"""Revisions of protein lines. Each revision is either a full-row upsert or a delete."""

from pyspark.sql import DataFrame

from pairomics.functions.expressions import quoted, aggregate_by
from pairomics.settings import STUDY_KEYS, Keys

RECENCY_KEY = "struct(revised_at, revision_id)"


def get_latest_revisions(revisions: DataFrame, **aggregates: str) -> DataFrame:
    """Return the latest revision of each ``row_id``, by ``revised_at`` and then ``revision_id``.

    Columns named in ``aggregates`` are instead aggregated over all revisions of the ``row_id``.
    """
    columns_sql = ", ".join(map(quoted, revisions.drop("row_id", *aggregates).columns))
    latest_sql = f"max_by(struct({columns_sql}), {RECENCY_KEY})"
    latest = aggregate_by(revisions, ["row_id"], latest=latest_sql, **aggregates)
    return latest.select("row_id", "latest.*", *aggregates)


def filter_newer_revisions(latest: DataFrame, existing: DataFrame) -> DataFrame:
    """Keep the ``latest`` revisions that are newer than any applied to their ``existing`` line."""
    applied = existing.filter("revision_id IS NOT NULL").selectExpr(
        "row_id", f"{RECENCY_KEY} AS applied"
    )
    joined = latest.join(applied, "row_id", "left")
    return joined.filter(f"applied IS NULL OR {RECENCY_KEY} > applied").drop("applied")


def apply_revisions(lines: DataFrame, revisions: DataFrame) -> DataFrame:
    """Merge the latest revisions into ``lines``, applying updates, inserts and deletes."""
    latest = get_latest_revisions(revisions)
    columns = [quoted(name) for name in lines.columns if name in revisions.columns]
    unchanged = lines.join(latest, "row_id", "left_anti")
    return unchanged.select(columns).union(
        latest.filter("NOT withdrawn").select(columns)
    )


def study_versions(
    lines: DataFrame, revisions: DataFrame, by: Keys = STUDY_KEYS
) -> DataFrame:
    """Compute a ``version`` checksum per study that changes when a line is added, or a current or
    former line gets a newer revision. Only ids and revision timestamps are read.
    """
    memberships = lines.select("row_id", *by).union(
        revisions.select("row_id", *by).distinct()
    )
    latest = get_latest_revisions(
        revisions.select("row_id", "revision_id", "revised_at")
    )
    checksum = "sum(CAST(xxhash64(row_id, revision_id) AS DECIMAL(28)))"
    return aggregate_by(
        memberships.join(latest, "row_id", "left"), by, version=checksum
    )
