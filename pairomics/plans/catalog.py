"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from pairomics.plans import (
    analysis,
    differential,
    enrichment,
    genes,
    ingest,
    motifs,
    networks,
    patterns,
    quality,
    updates,
)

_QUERY_MODULES = (
    analysis,
    ingest,
    quality,
    differential,
    genes,
    patterns,
    enrichment,
    networks,
    motifs,
    updates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
