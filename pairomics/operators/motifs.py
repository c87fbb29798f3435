"""Scanning protein sequences for short linear motifs."""

import math
import re
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairomics.functions.expressions import (
    array_literal,
    add_columns,
    literal,
    explode_rows,
    aggregate_by,
    filter_without_pushdown,
)
from pairomics.functions.matching import find_carried, find_matches, is_valid_pattern
from pairomics.functions.text import join_with_semicolons, normalize_symbol
from pairomics.session import ensure_parallelism
from pairomics.workspace import materialize

# Target workload per task, in residues times patterns. This takes a few seconds to search.
_SEARCH_PER_TASK = 2**29


class Motif(NamedTuple):
    motif: str
    regex: str
    motif_role: str | None = None


# Recognition sites of common modifying enzymes and binding domains, as amino-acid patterns.
BUILT_IN_MOTIFS = (
    Motif("PKA", "[RS][KR][T][S]", "Kinase"),
    Motif("PKC", "[KR][ST]", "Kinase"),
    Motif("CDK", "[ST]P[KR]", "Kinase"),
    Motif("MAPK", "P[TS]P", "Kinase"),
    Motif("CK1", "[ST][ST][ST]", "Kinase"),
    Motif("ATM/ATR", "SQ[TQ]", "Kinase"),
    Motif("DUB", "G[GST][GST]", "Ubiquitination"),
    Motif("UBA", "LAL", "Ubiquitination"),
    Motif("SUMO", "[VIL][K][DE]", "SUMOylation"),
    Motif("KAc", "K[A-V]", "Acetylation"),
    Motif("SH3", "[RK]{2,3}[PL][AP]", "Structural"),
    Motif("SH2", "Y[ED]", "Structural"),
    Motif("WW", "PP[PY]", "Structural"),
)
KINASE_MOTIFS = tuple(
    motif for motif in BUILT_IN_MOTIFS if motif.motif_role == "Kinase"
)


def density_sql(hits: str) -> str:
    """Return a SQL expression for the number of matches per thousand residues."""
    return f"{hits} / sequence_length * 1000"


def add_motif_metadata(df: DataFrame, motifs: Sequence[Motif]) -> DataFrame:
    """Replace the ``motif_no`` index with the ``motif``, ``regex`` and ``motif_role`` columns."""
    fields = dict(zip(Motif._fields, zip(*motifs)))
    metadata = {
        name: f"{array_literal(values)}[motif_no]" for name, values in fields.items()
    }
    return add_columns(df, **metadata).drop("motif_no")


def motif_catalog(library: DataFrame) -> DataFrame:
    """Union the ``built_in`` motifs with ``library``, preferring built-ins on name conflicts."""
    rows = [
        {
            **{name: literal(value) for name, value in motif._asdict().items()},
            "built_in": "true",
        }
        for motif in BUILT_IN_MOTIFS
    ]
    built_in_names = array_literal(motif.motif for motif in BUILT_IN_MOTIFS)
    curated = library.filter(f"NOT array_contains({built_in_names}, motif)")
    built_in = library.sparkSession.sql(f"SELECT {explode_rows(rows)}")
    return built_in.union(curated.selectExpr(*Motif._fields, "false"))


def filter_valid_sequences(sequences: DataFrame) -> DataFrame:
    """Keep non-empty sequences, add ``sequence_length`` and normalise ``gene`` (null if blank)."""
    return sequences.filter("residues != ''").selectExpr(
        "seq_id",
        f"nullif({normalize_symbol('gene')}, '') AS gene",
        "residues",
        "bigint(length(residues)) AS sequence_length",
    )


def get_latest_sequences(
    sequences: DataFrame, genes: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid sequence per gene by ``seq_id``, optionally limited to ``genes``.

    The ids are selected first to keep the residues out of the aggregation.
    """
    valid_sequences = filter_valid_sequences(sequences)
    ids = filter_without_pushdown(
        valid_sequences.select("gene", "seq_id"), "gene IS NOT NULL"
    )
    latest_ids = aggregate_by(ids, ["gene"], seq_id="max(seq_id)")
    if genes is not None:
        latest_ids = latest_ids.join(
            genes.select("gene").distinct(), "gene", "left_semi"
        )
    return ensure_parallelism(valid_sequences, "seq_id").join(
        latest_ids, "seq_id", "left_semi"
    )


def count_motifs(
    sequences: DataFrame, motifs: Sequence[Motif] = BUILT_IN_MOTIFS
) -> DataFrame:
    """Return an array of per-motif match ``counts`` per row of :func:`get_latest_sequences`."""
    return count_motifs_from_matches(match_motifs(sequences, motifs), motifs)


def count_motifs_from_matches(
    matches: DataFrame, motifs: Sequence[Motif] = BUILT_IN_MOTIFS
) -> DataFrame:
    """Compute :func:`count_motifs` from the output of :func:`match_motifs`."""
    counts = ", ".join(f"size({_starts(i)})" for i in range(len(motifs)))
    return matches.selectExpr("gene", "sequence_length", f"array({counts}) AS counts")


def mark_carriers(sequences: DataFrame) -> DataFrame:
    """Compute :func:`count_motifs` for the built-in motifs, capped at 1, without a Python UDF."""
    flags = ", ".join(
        f"int(residues RLIKE {literal(motif.regex)})" for motif in BUILT_IN_MOTIFS
    )
    # The explode forces the regex search to run before any join, so it runs once per gene.
    return sequences.selectExpr(
        "gene", "sequence_length", f"explode(array(array({flags}))) AS counts"
    )


def scan_motifs(
    sequences: DataFrame, motifs: Sequence[Motif] = BUILT_IN_MOTIFS, misses: bool = True
) -> DataFrame:
    """Return one row per sequence and motif with ``hits``, ``density`` and 0-based ``positions``.

    Matches are case-sensitive, greedy and non-overlapping. Pairs with no match are included only
    if ``misses`` is true.
    """
    matches = match_motifs(
        filter_valid_sequences(ensure_parallelism(sequences, "seq_id")), motifs
    )
    if misses:
        pairs = f"posexplode(array({', '.join(map(_starts, range(len(motifs))))}))"
    else:
        # Exploding the column directly would add an inferred filter that reruns the search.
        pairs = "inline(map_entries(matches))"
    match_stats = add_columns(
        matches.selectExpr(
            "seq_id", "gene", "sequence_length", f"{pairs} AS (motif_no, starts)"
        ),
        hits="bigint(size(starts))",
        density=density_sql("hits"),
        positions=join_with_semicolons("starts"),
    )
    return add_motif_metadata(match_stats, motifs).drop("starts")


def scan_library(
    sequences: DataFrame, library: DataFrame, page_size: int = 2000
) -> DataFrame:
    """Return the matches of every valid pattern in a motif table, as in :func:`scan_motifs`.

    Patterns are sent to the executors in pages of at most ``page_size``. Each page's matches are
    materialized before the next page is scanned.
    """
    scans = []
    for page in _iter_motif_pages(library, page_size):
        if scans:
            scans[-1] = materialize(scans[-1])
        scans.append(scan_motifs(sequences, page, misses=False))
    return reduce(DataFrame.union, scans) if scans else scan_motifs(sequences).limit(0)


def find_library_carriers(
    latest_sequences: DataFrame, library: DataFrame, page_size: int = 200
) -> DataFrame:
    """Return the (``gene``, ``motif``) pairs that :func:`scan_library` would find.

    Each search stops at its first match. Sequences are repartitioned by estimated workload, so a
    larger input increases the number of tasks rather than their duration.
    """
    sequences = materialize(latest_sequences.select("gene", "residues"))
    num_residues = sequences.selectExpr("nvl(sum(octet_length(residues)), 0)").first()[
        0
    ]
    num_cores = sequences.sparkSession.sparkContext.defaultParallelism
    scans = [sequences.selectExpr("gene", "'' AS motif").limit(0)]
    for page in _iter_motif_pages(library, page_size):
        num_partitions = max(
            math.ceil(num_residues * len(page) / _SEARCH_PER_TASK), num_cores
        )
        motif_no = F.explode(find_carried("residues", [motif.regex for motif in page]))
        matches = sequences.repartition(num_partitions, "gene").select(
            "gene", motif_no.alias("motif_no")
        )
        scans.append(add_motif_metadata(matches, page).select("gene", "motif"))
    return reduce(DataFrame.union, scans)


def _iter_motif_pages(library: DataFrame, page_size: int) -> Iterator[list[Motif]]:
    rows = library.filter("regex IS NOT NULL").select(*Motif._fields).toLocalIterator()
    motifs = (Motif(*row) for row in rows if is_valid_pattern(row.regex))
    while page := list(islice(motifs, page_size)):
        yield page


def pivot_motif_matches(
    matches: DataFrame, motifs: Sequence[Motif] = BUILT_IN_MOTIFS
) -> DataFrame:
    """Pivot the output of :func:`match_motifs` to one wide row per gene, with ``<motif>_count``,
    ``<motif>_density`` and ``<motif>_positions`` for every motif.
    """
    columns = {}
    for i, motif in enumerate(motifs):
        prefix = re.sub(r"\W", "_", motif.motif.lower())
        columns[f"{prefix}_count"] = f"bigint(size({_starts(i)}))"
        columns[f"{prefix}_density"] = density_sql(f"size({_starts(i)})")
        columns[f"{prefix}_positions"] = join_with_semicolons(_starts(i))
    return add_columns(
        matches.select("gene", "sequence_length", "matches"), **columns
    ).drop("matches")


def match_motifs(
    sequences: DataFrame, motifs: Sequence[Motif] = BUILT_IN_MOTIFS
) -> DataFrame:
    """Replace ``residues`` with ``matches``, a map from motif index to match start positions."""
    matches = find_matches("residues", [motif.regex for motif in motifs])
    return sequences.withColumn("matches", matches).drop("residues")


def _starts(motif_no: int) -> str:
    return f"coalesce(matches[{motif_no}], array())"
