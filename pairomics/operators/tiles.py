"""A tiled self-join that balances its output across tasks, even when the input is small.

Adaptive query execution splits a join by input size, so it misses a small group that produces many
pairs. This join hashes the members of a large group into tiles. Each pair of tiles on or above the
diagonal forms a cell of bounded size that any task can process.
"""

from pyspark.sql import DataFrame

from pairomics.functions.expressions import add_columns, aggregate_by
from pairomics.operators.skew import skew_join
from pairomics.session import get_parallelism
from pairomics.workspace import materialize

TILE_ROWS = 256

# Groups with the same tile count tend to produce the same member pairs. Co-locating their tiles in
# one task lets a partial aggregation by pair reduce the data before the shuffle.
_GROUPS_PER_CELL = 64
_CELL_KEYS = ["bundle", "low", "high"]


def tiled_self_join(df: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Return each pair of rows in a group once, as structs ``a`` and ``b`` in ``member_col`` order.

    ``member_col`` must be unique within a group. ``df`` is read several times.
    """
    tile_count_expr = f"shiftleft(1, int(ceil(log2(ceil(count(*) / {TILE_ROWS})))))"
    large_groups = materialize(
        aggregate_by(df, [group_col], tiles=tile_count_expr).filter("tiles > 1")
    )
    bundle_counts = aggregate_by(
        large_groups, ["tiles"], bundles=f"ceil(count(*) / {_GROUPS_PER_CELL})"
    )
    row_structs = df.selectExpr(group_col, "struct(*) AS row")
    tiled_rows = add_columns(
        skew_join(
            row_structs,
            skew_join(large_groups, bundle_counts, ["tiles"]),
            [group_col],
            "left",
        ),
        last="nvl(tiles, 1) - 1",
        tile=f"hash(row.{member_col}) & last",
        bundle=f"nvl2(tiles, xxhash64(tiles, pmod(hash({group_col}), bundles)), xxhash64({group_col}))",
    )
    replicated_rows = add_columns(
        tiled_rows.selectExpr("*", "explode(sequence(0, last)) AS partner"),
        low="least(tile, partner)",
        high="greatest(tile, partner)",
    )
    cells = aggregate_by(
        replicated_rows.repartition(get_parallelism(df), *_CELL_KEYS),
        [*_CELL_KEYS, group_col],
        lows="collect_list(row) FILTER (WHERE tile = low)",
        highs="collect_list(row) FILTER (WHERE tile = high)",
    )
    pairs = cells.selectExpr("*", "explode(lows) AS x").selectExpr(
        "*", "explode(highs) AS y"
    )
    is_ascending = f"x.{member_col} < y.{member_col}"
    return pairs.filter(f"low < high OR {is_ascending}").selectExpr(
        f"IF({is_ascending}, x, y) AS a", f"IF({is_ascending}, y, x) AS b"
    )
