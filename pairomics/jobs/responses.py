"""Build one network per saved response from the interaction service."""

from pyspark.sql import DataFrame

from pairomics.operators.network import build_undirected_edges
from pairomics.operators.topology import network_stats, spell_out_disconnected
from pairomics.settings import DEFAULT_CUTOFFS, Cutoffs
from pairomics.sources.responses import LAST_FIELD, parse_responses
from pairomics.sources.results import ResultFolder
from pairomics.workspace import materialize


def analyze_responses(
    responses: DataFrame,
    results: ResultFolder,
    cutoffs: Cutoffs = DEFAULT_CUTOFFS,
    score_field: int = LAST_FIELD,
) -> DataFrame:
    """Write ``response_edges`` and ``response_network_stats``, and return the statistics.

    Duplicate pairs within a response take the score of the last line that passes the score cutoff.
    A failed request yields an empty network.
    """
    pairs = parse_responses(responses, score_field)
    edges = materialize(
        build_undirected_edges(pairs, cutoffs, ["response_id"], latest="line_no")
    )
    stats = materialize(network_stats(responses.select("response_id"), edges))
    results.write_csv(
        response_edges=edges, response_network_stats=spell_out_disconnected(stats)
    )
    return stats
