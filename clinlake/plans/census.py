"""Inpatients per facility and day, counted by running sums over admissions and discharges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.text import is_blank


def inpatient_stays(enc: DataFrame) -> DataFrame:
    """``(facility_id, first_day, last_day, discharge_day)`` per stay.

    Messages sent again, and separate messages for admission and discharge, are one stay: the same patient and
    encounter at the same facility, or the same admission where the encounter has no id.
    """
    rows = enc.filter(F.upper(F.trim("encounter_class")).isin("I", "IP", "INPATIENT") & F.col("admit_ts").isNotNull() & ~is_blank(F.col("facility_id")))
    own_time = F.when(is_blank(F.col("encounter_id")), F.col("admit_ts")).alias("own_time")
    stays = rows.groupBy("source_system", "facility_id", "mpi_id", "encounter_id", own_time).agg(
        F.min("admit_ts").alias("start"), F.max("discharge_ts").alias("stop"))
    discharged = F.when(F.col("stop") >= F.col("start"), F.to_date("stop"))
    return stays.select("facility_id", F.to_date("start").alias("first_day"), F.coalesce(discharged, F.to_date("start")).alias("last_day"),
                        discharged.alias("discharge_day"))


def facility_daily_census(enc: DataFrame) -> DataFrame:
    """Inpatients present, admitted and discharged per facility and UTC day with anyone present.

    A stay adds one to the count on its first day and takes it back after its last one, however long it is. Only the
    days of the result are spread out, from the days on which a facility's count changes.
    """
    change = lambda day, present, admitted, discharged: F.struct(
        day.alias("day"), F.lit(present).alias("change"), F.lit(admitted).alias("admitted"), F.lit(discharged).alias("discharged"))
    changes = F.array(change(F.col("first_day"), 1, 1, 0), change(F.date_add("last_day", 1), -1, 0, 0), change(F.col("discharge_day"), 0, 0, 1))
    daily = (inpatient_stays(enc).select("facility_id", F.inline(changes)).filter("day IS NOT NULL").groupBy("facility_id", "day")
             .agg(*(F.sum(c).alias(c) for c in ("change", "admitted", "discharged"))))
    # One row per facility and day with a change, so a facility's window is bounded by the calendar.
    along = Window.partitionBy("facility_id").orderBy("day")
    daily = daily.withColumns({"present": F.sum("change").over(along), "until": F.lead("day").over(along)}).filter("present > 0")
    days = daily.withColumn("each", F.explode(F.sequence("day", F.date_sub("until", 1))))
    today = lambda c: F.when(F.col("each") == F.col("day"), F.col(c)).otherwise(0).alias(c)
    return days.select("facility_id", F.col("each").alias("day"), "present", today("admitted"), today("discharged"))
