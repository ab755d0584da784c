"""Gap-free surrogate keys that follow input order, without a one-task sort.

A plain ``row_number()`` over the whole table plans a single partition.
Rows are instead numbered inside blocks (a file, cut into runs of
``block_lines`` lines so one huge file still spreads over tasks), and each
block is shifted by the rows of all blocks before it.  Running sums over the
blocks, and numbers of distinct values, are taken within ranges of the order, so
only one total per range is summed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlark.session import materialize

DEFAULT_BLOCK_LINES = 1 << 16


def ordered_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deal rows into ranges of ``order`` of about equal size and store them.

    ``_range`` grows with the order.  The limits come from a sample of the
    data, so outliers do not crowd the other rows into one range; storing the
    rows keeps each one in its range if a task runs again.
    """
    return materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ordered-ranges")


def total_before(df: DataFrame, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before each row in ``order``.

    Each range of the order is summed by itself, and the totals of earlier
    ranges are added.
    """
    ranged = ordered_ranges(df, order)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_range").agg(F.sum(value).alias("_total"))
              .select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(starts), "_range")
            .withColumn(name, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .select(*df.columns, name))


def sequential_ids(df: DataFrame, name: str = "Sales_ID", major: str = "src_file",
                   minor: str = "line_no", block_lines: int = DEFAULT_BLOCK_LINES,
                   once: bool = False) -> DataFrame:
    """Prepend ``name`` = 1..N following ascending (``major``, ``minor``).

    Rows equal in both columns get consecutive numbers in either order.  The
    numbering does not depend on how the input is split or stored.  With ``once``
    only one of the rows equal in both columns is kept, found in the same sort.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(minor) / block_lines))
    sizes = blocked.groupBy(major, "_blk").agg((F.count_distinct(minor) if once else F.count(F.lit(1))).alias("_rows"))
    # Stored, so that the planner knows how small they are.  An offset names its block, and
    # numbers sort faster than file names that all begin alike.
    offsets = materialize(total_before(sizes, [major, "_blk"], "_rows", "_offset").drop("_rows"), "block-offsets")
    within = Window.partitionBy("_offset").orderBy(minor)
    placed = blocked.join(offsets, [major, "_blk"])
    place = F.row_number().over(within)
    if once:
        placed = placed.withColumn("_first", place == F.rank().over(within))
        place = F.dense_rank().over(within)
    numbered = placed.withColumn(name, (F.col("_offset") + place).cast("long"))
    if once:
        numbered = numbered.where("_first")
    return numbered.select(name, *df.columns)


def first_appearance_ids(df: DataFrame, values: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """One row per distinct tuple of ``values``, numbered 1, 2, ... by first row.

    The first row of a tuple is its smallest ``order`` tuple; a null equals a
    null.  The aggregate is partial (map-side), so only the distinct tuples
    are numbered.
    """
    # The minimum of a number is aggregated by hashing, that of a struct by sorting every row.
    first = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    firsts = df.groupBy(*values).agg(F.min(first).alias("_first"))
    numbered = total_before(firsts.withColumn("_one", F.lit(1)), ["_first"], "_one", "_before")
    return numbered.select((F.col("_before") + 1).cast("long").alias(name), *values)
