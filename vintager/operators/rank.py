"""Global ordinals over a sorted table without funnelling it through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintager.session import scratch_dir


def global_ordinal(df: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``, which should be a total order.

    The table is sorted once, and each partition numbers its own rows. The sorted rows are
    written under the checkpoint folder, so that the number of rows in earlier partitions,
    which is added to every position, is counted over the same partitions that the rows came from.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    # Partition and position in it, as the sort left them: the high and low part of the id.
    place = F.monotonically_increasing_id()
    path = f"{scratch_dir(df.sparkSession, 'ordinals')}/rows"
    df.orderBy(*cols).withColumn("_place", place).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_place", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # One row for each partition of the sort: a small, bounded side.
    numbered = rows.join(F.broadcast(offsets), "_part")
    local = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.withColumn(name, (F.col("_offset") + local).cast("int")).drop("_part", "_place", "_offset")
