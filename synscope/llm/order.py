"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

CUTS = 4096


def hash_cut(order: Column) -> Column:
    """One of 4,096 consecutive ranges of a 64-bit hash, in the order of the signed hash."""
    return F.shiftright(order, 52)


def running_total(df: DataFrame, group: str, cut: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: the total of ``value`` over the earlier rows of the same group.

    ``cut`` splits each group into consecutive ranges of ``order``. The ranges
    are summed first, so a window only ever holds one range of one group and a
    group with a third of all rows is spread over many tasks. ``group`` must
    not be null. Rows that tie in ``order`` are numbered arbitrarily.
    """
    # As one column, group and range can't be dealt out by the group alone.
    df = df.withColumn("_cut", cut).withColumn("_part", F.struct(group, "_cut"))
    earlier = W.partitionBy(group).orderBy("_cut").rowsBetween(W.unboundedPreceding, -1)
    cuts = (
        df.groupBy("_part", group, "_cut").agg(F.sum(value).alias("_sum"))
        .select("_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    inside = W.partitionBy("_part").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return df.join(cuts, "_part").withColumn(name, total.cast("long")).drop("_cut", "_part", "_before")
