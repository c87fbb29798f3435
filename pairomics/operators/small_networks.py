"""Process size-bounded networks with NumPy, one Arrow batch of networks at a time."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pairomics.functions.expressions import aggregate_by
from pairomics.settings import Keys


class NetworkBatch(NamedTuple):
    """A batch of networks stored as one graph, with nodes indexed by network and then by name.

    ``first`` and ``second`` hold the endpoints of each edge. ``network_of`` and ``names`` have one
    entry per node, and ``keys`` has one row per network.
    """

    first: np.ndarray
    second: np.ndarray
    network_of: np.ndarray
    names: pa.Array
    keys: pa.RecordBatch

    @property
    def starts(self) -> np.ndarray:
        """The index of each network's first node."""
        return np.flatnonzero(np.diff(self.network_of, prepend=-1))

    @property
    def degrees(self) -> np.ndarray:
        return np.bincount(np.concatenate([self.first, self.second]))


def map_networks(
    edges: DataFrame,
    by: Keys,
    metric_fn: Callable[[NetworkBatch], tuple[np.ndarray, dict]],
    result_schema: str,
) -> DataFrame:
    """Apply ``metric_fn`` to batches of networks. Each network must fit in a single task.

    ``metric_fn`` returns the network index of each result row and a dict of result columns
    matching the DDL string ``result_schema``.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            network_indices, results = metric_fn(_numbered(batch))
            yield pa.record_batch(
                {**{key: batch[key].take(network_indices) for key in by}, **results}
            )

    edge_lists = aggregate_by(
        edges, by, ends="flatten(collect_list(array(node1, node2)))"
    )
    key_ddl = [edge_lists.select(*by).schema.toDDL()] if by else []
    return edge_lists.mapInArrow(process_batches, ", ".join([*key_ddl, result_schema]))


def _numbered(networks: pa.RecordBatch) -> NetworkBatch:
    endpoints = networks["ends"]
    encoded = pc.list_flatten(endpoints).dictionary_encode()
    sort_order = np.asarray(pc.sort_indices(encoded.dictionary)).astype(np.int64)
    num_symbols = max(len(sort_order), 1)
    codes = np.asarray(pc.list_parent_indices(endpoints)) * num_symbols
    codes += sort_order.argsort()[np.asarray(encoded.indices)]
    node_codes, node_indices = np.unique(codes, return_inverse=True)
    names = encoded.dictionary.take(sort_order[node_codes % num_symbols])
    return NetworkBatch(
        node_indices[0::2],
        node_indices[1::2],
        node_codes // num_symbols,
        names,
        networks,
    )
