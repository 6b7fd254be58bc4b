"""Dense ranking without funnelling every row through one task.

``dense_rank() OVER (ORDER BY m DESC)`` with no partition moves the whole
input to a single task. Here the rows are sorted into ranges of the value, one
per task, and written once to the work folder, so every later read sees the
same ranges. Each range is ranked on its own, and its ranks are shifted by the
number of different values in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelens.sources.sinks import materialize

_RANGE = "_rank_range"


def dense_rank(df: DataFrame, value_col: str, rank_col: str, descending: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank_col``: the dense rank of ``value_col`` within each ``by`` group.

    The highest value ranks 1 when ``descending``; ties share a rank, ranks
    have no gaps, and nulls rank after every value.
    """
    by = list(by)
    order = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    ranges = materialize(df.repartitionByRange(*by, order).withColumn(_RANGE, F.spark_partition_id()), "ranked")
    ranked = ranges.withColumn(rank_col, F.dense_rank().over(Window.partitionBy(*by, _RANGE).orderBy(order)))
    # One row per group and range.
    groups = [*by, _RANGE]
    earlier = Window.partitionBy(*by).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranked.groupBy(*groups).agg(F.max(rank_col).alias("_size"))
    shifts = sizes.select(*[F.col(c).alias(f"_of_{c}") for c in groups], F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_shift"))
    joined = ranked.join(shifts, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in groups])
    return joined.select(*df.columns, (F.col(rank_col) + F.col("_shift")).cast("int").alias(rank_col))


def sort_by_rank(df: DataFrame, rank_col: str, *tiebreak: str) -> DataFrame:
    """Order a leaderboard by rank; ties are ordered by ``tiebreak`` columns."""
    return df.orderBy(F.col(rank_col).asc(), *[F.col(c).asc() for c in tiebreak])


def top_n(df: DataFrame, rank_col: str, n: int) -> DataFrame:
    """Rows whose rank is at most ``n``; ties at the cut are all kept."""
    return df.where(F.col(rank_col) <= F.lit(n))
