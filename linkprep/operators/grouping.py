"""Skew-safe grouping helpers.

One organisation, block or person may hold a large share of all rows, so
per-group work is written to avoid sending a whole hot group to one task:
aggregates are partial (map-side) before the shuffle, top-k keeps at most k
rows per group on each map task, and per-group positions are computed from
a range-partitioned global sort instead of a window over the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkprep.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with a 1-based rank.

    Spark plans ``row_number() <= k`` with a map-side group limit before the
    shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn(rank_name, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_name) <= k)


def positions_within_groups(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    position_name: str = "position",
    last_name: str = "is_last",
) -> DataFrame:
    """Number the rows of each group 1..n in ``order_cols`` order (ascending).

    ``group_cols + order_cols`` must identify rows uniquely.  The rows are
    sorted globally with range partitioning, which splits even a very large
    group over many tasks.  Each row's global position is its index within
    its partition plus the row count of all earlier partitions (a table of
    one row per partition).  A group's first and last positions are then a
    partial aggregate, and the position within the group is the difference.
    The sorted, numbered rows are written to the shared folder once, so a
    lost executor cannot renumber them.
    """
    keys = [*group_cols, *order_cols]
    sorted_rows = df.repartitionByRange(*[F.col(c) for c in keys]).sortWithinPartitions(*keys)
    mono = F.monotonically_increasing_id()
    numbered = sorted_rows.select(
        "*",
        F.shiftright(mono, _LOCAL_BITS).alias("__part"),
        (mono - F.shiftleft(F.shiftright(mono, _LOCAL_BITS), _LOCAL_BITS)).alias("__local"),
    )
    numbered = materialize(numbered, "numbered-rows")
    sizes = numbered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a proven small table, safe to broadcast.
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__offset"),
    )
    placed = numbered.join(F.broadcast(offsets), "__part").select(
        "*", (F.col("__offset") + F.col("__local")).alias("__pos")
    )
    bounds = placed.groupBy(*group_cols).agg(
        F.min("__pos").alias("__first"), F.max("__pos").alias("__last")
    )
    return placed.join(bounds, group_cols).select(
        *df.columns,
        (F.col("__pos") - F.col("__first") + 1).cast("int").alias(position_name),
        (F.col("__pos") == F.col("__last")).alias(last_name),
    )
