"""Keep one row per key without a window over the key.

A ``row_number()`` window sends every row of a key to one task; a key holding a third
of all rows (a test patient, a file delivered over and over) would stall the job.
``min_by``/``max_by`` aggregate partially on the map side instead, so each task
ships at most one candidate per key to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_one(df: DataFrame, keys: list[str], order: list[Column], largest: bool = False) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are smallest (or largest),
    compared left to right. Columns keep their order."""
    values = [c for c in df.columns if c not in keys]
    pick = (F.max_by if largest else F.min_by)(F.struct(*values), F.struct(*order))
    return df.groupBy(*keys).agg(pick.alias("_pick")).select(*keys, "_pick.*").select(*df.columns)


def nulls_last(c: Column) -> list[Column]:
    """Ordering fields that sort ``c`` ascending with NULLs after every value."""
    return [c.isNull(), c]


def descending(ts: Column) -> Column:
    """A timestamp as a number that sorts in the opposite direction."""
    return -F.unix_micros(ts.cast("timestamp"))
