"""Carry the latest marker forward along an ordered sequence, skew-safely.

Typical use: within each file, every line takes the most recent header line at or
before it (an HL7 line takes the latest ``MSH``). A plain window partitioned by file
would send a huge file (a backfill holding a tenth of all lines) to one task.
Instead the sequence is cut into fixed-size blocks of positions:

1. inside each (group, block) a running ``max`` over the block gives the latest
   marker within the block so far (bounded partitions);
2. one summary row per block holds the block's latest marker, and a running max
   over the block summaries of a group gives the marker carried in from earlier
   blocks (one row per block, so tiny);
3. the two are joined on (group, block); the local marker wins.

Markers are structs whose first field is the position, so ``max`` picks the latest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def carry_forward_latest(df: DataFrame, group: list[str], position: str, marker: Column,
                         out: str, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add column ``out``: the greatest non-NULL ``marker`` at or before each row's position.

    ``marker`` must be NULL on non-marker rows and a struct starting with the
    position on marker rows.
    """
    blk = F.floor(F.col(position) / F.lit(block_size)).cast("long")
    marked = df.withColumn("_blk", blk).withColumn("_mark", marker)
    local_w = (Window.partitionBy(*group, "_blk").orderBy(position)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = marked.withColumn("_local", F.max("_mark").over(local_w))
    summary = marked.groupBy(*group, "_blk").agg(F.max("_mark").alias("_bmax"))
    prior_w = (Window.partitionBy(*group).orderBy("_blk")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(*group, "_blk", F.max("_bmax").over(prior_w).alias("_carried"))
    return (local.join(carried, [*group, "_blk"], "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carried")))
            .drop("_blk", "_mark", "_local", "_carried"))
