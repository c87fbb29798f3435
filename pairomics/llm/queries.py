"""Queries that run the corpus operators with production settings on a data directory's tables.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id`` and
``toxic``; ``benchmark`` has ``item_id`` and ``text``; ``embeddings`` has ``vec_id`` and
``embedding``; ``pages`` has ``page_id``, ``url`` and ``html``.
"""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairomics.llm.clustering import cluster_vectors
from pairomics.llm.decontamination import find_contamination
from pairomics.llm.exact_copies import find_exact_duplicates
from pairomics.llm.identifiers import KNOWN_FORMATS
from pairomics.llm.inverted_index import build_index
from pairomics.llm.language import fit_languages, identify_languages
from pairomics.llm.lines import deduplicate_lines
from pairomics.llm.mixing import MixConfig, build_mix_report
from pairomics.llm.personal_data import DISCOVERED_KIND, find_personal_data
from pairomics.llm.search import search
from pairomics.llm.simhash import find_near_duplicates
from pairomics.llm.substrings import deduplicate_substrings
from pairomics.llm.token_counts import count_tokens, load_vocabulary
from pairomics.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from pairomics.llm.warc import read_pages, write_archive
from pairomics.sources.results import ResultFolder
from pairomics.sources.tables import table_path

MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)
VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024

# Holdout rows are excluded from training so that model accuracy can be evaluated.
LANGUAGE_HOLDOUT = "crc32(binary(string(doc_id))) % 4 <=> 2"
TOXICITY_HOLDOUT = "crc32(binary(string(doc_id))) % 3 <=> 1"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the corpus size."""
    return build_mix_report(read(spark, data_dir), MIX_CONFIG)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the non-holdout documents."""
    docs = read(spark, data_dir)
    model = fit_languages(docs.filter(f"NOT ({LANGUAGE_HOLDOUT})"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{LANGUAGE_HOLDOUT} AS held_out", "lang_pred", "score", "code_bits"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarize the result for each document."""
    return deduplicate_substrings(read(spark, data_dir), length=100).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept."""
    digest = F.expr("sha2(coalesce(text, ''), 256) AS text_sha256")
    return find_exact_duplicates(read(spark, data_dir), digest)


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word-trigram SimHash, within a Hamming distance of 2."""
    duplicates = find_near_duplicates(read(spark, data_dir), shingle=3, max_distance=2)
    return duplicates.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the non-holdout labels in ``data_dir``."""
    labels = read(spark, data_dir, "labels").filter(f"NOT ({TOXICITY_HOLDOUT})")
    return fit_toxicity(read(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    return score_toxicity(
        read(spark, data_dir), toxicity_model(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{TOXICITY_HOLDOUT} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}D) AS predicted",
        "passages",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are within edit distance 2 of an earlier line."""
    cleaned = deduplicate_lines(read(spark, data_dir), max_edits=2)
    return cleaned.selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
        "text",
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the benchmark items that each document quotes, verbatim or with substituted values.

    Items that share a quoted passage are reported as one class, whose members are written to the
    ``item_classes`` table.
    """
    leaks = find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    ResultFolder(spark, output_dir).write_parquet("item_classes", leaks.members)
    return leaks.documents


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    counts = count_tokens(read(spark, data_dir), load_vocabulary(path))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest for the known formats."""

    def format_spans_expr(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_expr(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"

    known_spans_expr = f"filter(spans, s -> s.kind != '{DISCOVERED_KIND}')"
    return find_personal_data(read(spark, data_dir)).selectExpr(
        "doc_id",
        *map(count_expr, KNOWN_FORMATS),
        f"sha2({format_spans_expr(known_spans_expr)}, 256) AS base_sha256",
        f"{format_spans_expr('spans')} AS spans",
        count_expr(DISCOVERED_KIND),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's cluster and its inertia after three iterations of k-means (k=16)."""
    members, clusters = cluster_vectors(
        read(spark, data_dir, "embeddings"), k=16, dimensions=64
    )
    cluster_stats = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        clusters.selectExpr("sum(inertia)").scalar().alias("inertia"),
        F.expr(
            "sha2(array_join(CAST(centroid AS ARRAY<STRING>), ','), 256) AS centroid_sha256"
        ),
    )
    return members.join(F.broadcast(cluster_stats), "cluster").select(
        *members.columns, *cluster_stats.columns[1:]
    )


_ASSIGNMENT_SQL = """members{n} AS (
    SELECT vec_id, point, cluster, centroid,
           list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)]) AS d
    FROM points, centroids{n} QUALIFY row_number() OVER (PARTITION BY place ORDER BY d, cluster) = 1
)"""
_ROUND_SQL = f"""{_ASSIGNMENT_SQL}, centroids{{next}} AS (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids{{n}} LEFT JOIN (
        SELECT cluster, list((total - (total % n + n) % n) // n ORDER BY i)::BIGINT[] AS moved
        FROM (SELECT cluster, i, sum(point[i]) AS total, count(*) AS n
              FROM members{{n}}, range(1, 65) AS components(i) GROUP BY cluster, i)
        GROUP BY cluster
    ) USING (cluster)
)"""
VECTOR_CLUSTERS_SQL = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS place, vec_id,
           [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids0 AS (
    SELECT row_number() OVER (ORDER BY sha256('1:' || vec_id), point) - 1 AS cluster, point AS centroid
    FROM points QUALIFY cluster < 16
), {", ".join(_ROUND_SQL.format(n=n, next=n + 1) for n in range(3))}, {_ASSIGNMENT_SQL.format(n=3)}
SELECT vec_id, cluster::INT AS cluster, d::BIGINT AS distance,
       (sum(d) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(d) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM members3
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to the WARC archive ``pages_warc``, then read back each record's metadata."""
    path = ResultFolder(spark, output_dir).location("pages_warc")
    write_archive(read(spark, data_dir, "pages"), path, min_revisit_bytes=100)
    payload_exprs = {
        "payload_bytes": "bigint(length(payload))",
        "payload_digest": "sha2(payload, 256)",
    }
    return read_pages(spark, path, **payload_exprs).select(
        "page_id", *payload_exprs, "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH copies AS (
    SELECT page_id, payload, first(page_id) OVER equals AS original,
           strlen(payload) >= 100 AND row_number() OVER equals > 1 AS revisit
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW equals AS (PARTITION BY payload ORDER BY page_id)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(revisit, 'revisit', 'response') AS record_type, if(revisit, original, NULL) AS refers_to
FROM copies
"""


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item by BM25 score."""
    return search(
        build_index(read(spark, data_dir)), read(spark, data_dir, "benchmark"), k=10
    )


_TERMS_SQL = rf"""unnest(regexp_extract_all(
    translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[0-9a-z\x{{80}}-\x{{10FFFF}}]+'))"""
BEST_MATCHES_SQL = f"""
WITH counts AS (
    SELECT place, doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY place) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT place, doc_id, {_TERMS_SQL} AS term
          FROM (SELECT row_number() OVER () AS place, doc_id, text FROM documents))
    GROUP BY place, doc_id, term
), corpus AS (
    SELECT count(DISTINCT place) AS n, sum(tf) AS total FROM counts
), scored AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * length * n // total)))) AS score
    FROM (SELECT DISTINCT item_id, {_TERMS_SQL} AS term FROM benchmark)
    JOIN counts USING (term), corpus
    GROUP BY item_id, place, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score::BIGINT AS score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""
