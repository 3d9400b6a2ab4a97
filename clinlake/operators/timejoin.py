"""Keyed time joins without a key-wide window or an all-pairs product.

Spark has no as-of or band join. These compose them from windows and equi-joins on
(key, time bucket): a key with a third of all rows is spread over its buckets, and
each probe row meets at most two buckets of candidates. Probe rows travel through
the plan as a struct, so no row is ever looked up again by a generated id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH = "1970-01-01"


def day_bucket(ts: Column, width_days: int) -> Column:
    return F.floor(F.datediff(F.to_date(ts), F.lit(EPOCH)) / F.lit(width_days)).cast("long")


def hour_index(ts: Column) -> Column:
    """Whole hours since the epoch of ``ts`` truncated to the hour."""
    return F.floor(F.unix_micros(F.date_trunc("hour", ts).cast("timestamp")) / F.lit(3_600_000_000)).cast("long")


def _row_type(df: DataFrame) -> str:
    return df.select(F.struct(*df.columns).alias("r")).schema["r"].dataType.simpleString()


def next_within_days(probes: DataFrame, cands: DataFrame, key: str, probe_ts: str, cand_ts: str,
                     classes: list[str], class_col: str, days: int) -> DataFrame:
    """For each probe row, the earliest candidate time in (probe_ts, probe_ts + days], overall
    and per class value; adds ``next_any`` and ``next_<class>`` (lower-cased) columns.

    Work is cut by calendar day, so a key's rows spread over all its days. For a probe on
    day d the window holds: later candidates of day d (a running minimum over
    (key, day) ordered by time descending, candidates at the probe instant sorted after
    it); all of days d+1 .. d+days-1 (a range frame over per-(key, day) minima, one row
    per key and day); and the part of day d+days up to the limit (that day's minimum,
    kept when within the limit).
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    names = [c.lower() for c in classes]
    row_t = _row_type(probes)
    ts_t = cands.schema[cand_ts].dataType.simpleString()
    day = lambda c: F.datediff(F.to_date(c), F.lit(EPOCH))
    pe = probes.select(F.col(key).alias("_k"), F.col(probe_ts).alias("_ts"), F.lit(0).alias("_kind"),
                       F.struct(*probes.columns).alias("_row"),
                       *[F.lit(None).cast(ts_t).alias(f"_c_{n}") for n in names])
    base = cands.filter(F.col(cand_ts).isNotNull() & F.col(key).isNotNull())
    ce = base.select(F.col(key).alias("_k"), F.col(cand_ts).alias("_ts"), F.lit(1).alias("_kind"),
                     F.lit(None).cast(row_t).alias("_row"),
                     *[F.when(F.col(class_col) == c, F.col(cand_ts)).alias(f"_c_{n}") for c, n in zip(classes, names)])
    ev = pe.unionByName(ce).withColumn("_d", day(F.col("_ts")))
    w = (Window.partitionBy("_k", "_d").orderBy(F.col("_ts").desc(), F.col("_kind").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = (ev.select("_k", "_d", "_ts", "_kind", "_row", *[F.min(f"_c_{n}").over(w).alias(f"_s_{n}") for n in names])
            .filter(F.col("_kind") == 0))
    per_day = ev.groupBy("_k", "_d").agg(*[F.min(f"_c_{n}").alias(f"_m_{n}") for n in names])
    if days > 1:
        mid_w = Window.partitionBy("_k").orderBy("_d").rangeBetween(1, days - 1)
        mid = per_day.select("_k", "_d", *[F.min(f"_m_{n}").over(mid_w).alias(f"_i_{n}") for n in names])
    else:
        mid = per_day.select("_k", "_d", *[F.lit(None).cast(ts_t).alias(f"_i_{n}") for n in names])
    last = per_day.select("_k", (F.col("_d") - days).alias("_d"), *[F.col(f"_m_{n}").alias(f"_l_{n}") for n in names])
    j = same.join(mid, ["_k", "_d"], "left").join(last, ["_k", "_d"], "left")
    limit = F.col("_ts") + F.make_interval(days=F.lit(days))
    picked = [F.coalesce(F.col(f"_s_{n}"), F.col(f"_i_{n}"),
                         F.when(F.col(f"_l_{n}") <= limit, F.col(f"_l_{n}"))).alias(f"next_{n}") for n in names]
    out = j.select("_row.*", *picked)
    return out.withColumn("next_any", F.least(*[F.col(f"next_{n}") for n in names]))


def first_at_or_after(probes: DataFrame, events: DataFrame, key: str, probe_ts: str, event_ts: str,
                      payload: str, bucket_days: int = 1) -> DataFrame:
    """For each probe row, the event with the same key and the smallest ``event_ts >= probe_ts``
    (ties by ``payload`` ascending); adds ``first_ts`` and ``first_payload``.

    Same bucket: running minimum of (time, payload) over (key, bucket) ordered by time
    descending, events before probes at equal times. Later buckets: the minimum of each
    bucket, then a suffix minimum over the key's buckets (one row per bucket).
    """
    row_t = _row_type(probes)
    ev_t = f"struct<t:{events.schema[event_ts].dataType.simpleString()},v:string>"
    pe = probes.select(F.col(key).alias("_k"), F.col(probe_ts).alias("_ts"), F.lit(1).alias("_kind"),
                       F.struct(*probes.columns).alias("_row"), F.lit(None).cast(ev_t).alias("_e"))
    ee = events.filter(F.col(event_ts).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), F.col(event_ts).alias("_ts"), F.lit(0).alias("_kind"),
        F.lit(None).cast(row_t).alias("_row"),
        F.struct(F.col(event_ts).alias("t"), F.col(payload).cast("string").alias("v")).alias("_e"))
    ev = pe.unionByName(ee).withColumn("_b", day_bucket(F.col("_ts"), bucket_days))
    w = (Window.partitionBy("_k", "_b").orderBy(F.col("_ts").desc(), F.col("_kind").asc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same = ev.select("_k", "_b", "_kind", "_row", F.min("_e").over(w).alias("_same")).filter(F.col("_kind") == 1)
    buckets = (ev.groupBy("_k", "_b").agg(F.min("_e").alias("_bmin")))
    later_w = Window.partitionBy("_k").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = buckets.select("_k", "_b", F.min("_bmin").over(later_w).alias("_later"))
    j = same.join(later, ["_k", "_b"], "left").select(
        "_row", F.coalesce(F.col("_same"), F.col("_later")).alias("_first"))
    return j.select("_row.*", F.col("_first.t").alias("first_ts"), F.col("_first.v").alias("first_payload"))


def band_pairs_hours(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
                     hours: int) -> DataFrame:
    """Pairs with equal ``key``, ``right_ts > left_ts`` and at most ``hours`` hour boundaries
    between; adds ``hours_between``. Apart from ``key`` the two sides' column names must differ.

    Both sides are bucketed by hour index into ``hours``-wide buckets; each left row is
    offered to its own and the next bucket, so each pair is found exactly once.
    """
    lb = F.floor(hour_index(F.col(left_ts)) / hours).cast("long")
    l = (left.filter(F.col(left_ts).isNotNull() & F.col(key).isNotNull())
         .withColumn("_b", F.explode(F.array(lb, lb + 1))))
    r = (right.filter(F.col(right_ts).isNotNull() & F.col(key).isNotNull())
         .withColumn("_b", F.floor(hour_index(F.col(right_ts)) / hours).cast("long")))
    gap = hour_index(F.col(right_ts)) - hour_index(F.col(left_ts))
    return (l.join(r, [key, "_b"]).filter((F.col(right_ts) > F.col(left_ts)) & (gap <= hours))
            .withColumn("hours_between", gap).drop("_b"))


def interval_join_left(points: DataFrame, intervals: DataFrame, key: str, point_ts: str, start: str, end: str,
                       bucket_days: int = 7) -> DataFrame:
    """Left join of points to every interval of the same ``key`` with start <= point_ts <= end.
    Apart from ``key`` the two sides' column names must differ.

    Both sides meet on (key, bucket of ``bucket_days`` days). An interval is placed only in
    those of its buckets in which its key has points, so one that never ends costs no more
    than its key's points. ``points`` is read twice.
    A point matching nothing keeps one row with NULL interval columns.
    """
    pt = points.withColumn("_pb", day_bucket(F.col(point_ts), bucket_days))
    filled = pt.groupBy(F.col(key).alias("_fk")).agg(F.collect_set("_pb").alias("_filled"))
    iv = intervals.filter(F.col(start).isNotNull() & F.col(end).isNotNull() & F.col(key).isNotNull())
    b0, b1 = day_bucket(F.col(start), bucket_days), day_bucket(F.col(end), bucket_days)
    iv = (iv.join(filled, F.col(key) == F.col("_fk"))
          .withColumn("_ib", F.explode(F.filter("_filled", lambda b: b.between(b0, b1))))
          .withColumnRenamed(key, "_ik").drop("_fk", "_filled"))
    cond = ((F.col(key) == F.col("_ik")) & (F.col("_pb") == F.col("_ib")) & (F.col(start) <= F.col(point_ts))
            & (F.col(point_ts) <= F.col(end)))
    return pt.join(iv, cond, "left").drop("_pb", "_ib", "_ik")
