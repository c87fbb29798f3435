"""Assign unique keys to corpus rows so that decisions computed on narrow tables can be joined back."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairomics.llm.bloom import BloomFilter
from pairomics.operators.ranking import rank_within
from pairomics.operators.skew import split_by_size
from pairomics.session import configured
from pairomics.workspace import materialize

DOC_KEY = ["doc", "copy"]

_MAX_DOC_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def with_doc_key(docs: DataFrame, *passthrough_columns: Column | str) -> DataFrame:
    """Return each document's unique ``DOC_KEY``, ``doc_id``, ``text`` (empty if null) and ``row``.

    ``row`` nests the ``passthrough_columns`` (all columns by default) in a struct to avoid name
    collisions. Keys sort by id, with nulls last. Rows with duplicate ids are numbered in ``copy``,
    ordered by a hash of their contents.
    """
    rows = docs.select(
        F.expr(f"coalesce(bigint(doc_id), {_MAX_DOC_ID}L) AS doc"),
        "doc_id",
        F.expr("coalesce(text, '') AS text"),
        F.struct(*(passthrough_columns or ["*"])).alias("row"),
    )
    unique_id_rows, duplicate_id_rows = split_by_size(rows, ["doc"], limit=1)
    # A literal 0 would be constant-folded out of join keys, forcing an extra shuffle of rows that
    # are already grouped by key.
    unique_id_rows = unique_id_rows.selectExpr("*", "doc - doc AS copy")
    if duplicate_id_rows is None:
        return unique_id_rows
    sort_keys = [F.xxhash64("text"), F.expr("xxhash64(string(row))")]
    ranked = materialize(rank_within(duplicate_id_rows, ["doc"], sort_keys))
    return unique_id_rows.unionByName(
        ranked.withColumn("copy", F.expr("rank - 1")).drop("rank")
    )


def join_decisions(keyed_docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Join a narrow table of per-document ``decisions`` to the documents on ``DOC_KEY``.

    The table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    the texts.
    """
    return keyed_docs.join(decisions.hint("shuffle_hash"), DOC_KEY, how)


def attach_sparse_decisions(keyed_docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Left join rows from :func:`with_doc_key` with ``decisions`` that cover only a few of them."""
    decisions = materialize(decisions)
    might_match = _might_have_decision(decisions)
    joined = join_decisions(keyed_docs.filter(might_match), decisions, "left")
    return joined.unionByName(keyed_docs.filter(~might_match), allowMissingColumns=True)


def _might_have_decision(decisions: DataFrame) -> Column:
    """Return a Bloom filter predicate that lets nearly all unmatched documents skip the shuffle join."""
    return BloomFilter(decisions.selectExpr("xxhash64(doc) AS key")).might_contain(
        "xxhash64(doc)"
    )


def anti_join_documents(keyed_docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the original columns of the :func:`with_doc_key` rows that are not in ``keys_to_drop``.

    Only rows that are likely to be dropped are shuffled.
    """
    keys_to_drop = materialize(keys_to_drop.select(*DOC_KEY))
    might_match = _might_have_decision(keys_to_drop)
    false_positives = join_decisions(
        keyed_docs.filter(might_match), keys_to_drop, "left_anti"
    )
    return false_positives.unionByName(keyed_docs.filter(~might_match)).select("row.*")


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the small result of a large shuffle and delete the shuffle files immediately."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)
