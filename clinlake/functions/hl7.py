"""HL7 v2 field access. Outside MSH, field n is the (n+1)th '|' part of a line and
component k the kth '^' part of a field; absent parts are ''."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_line(line: Column) -> Column:
    return F.split(line, r"\|", -1)


def field(fields: Column, n: int) -> Column:
    """Field n of a split segment line ('' when absent)."""
    return F.coalesce(F.get(fields, n), F.lit(""))


def comp(value: Column, k: int) -> Column:
    """Component k of a field ('' when absent)."""
    return F.split_part(value, F.lit("^"), F.lit(k))
