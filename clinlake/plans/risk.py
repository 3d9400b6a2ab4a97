"""How likely a discharge is to be followed by a readmission within 30 days, by what is known on that day."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.plans.readmission import INDEX_KEY

#: Days before a discharge in which the patient's earlier discharges are counted.
HISTORY = (30, 90, 365, 36_500)
#: Share of discharges, the earliest ones, that come before the holdout.
PAST = 0.8
#: Days after a discharge in which a readmission counts. Later discharges than that before the cut-off teach nothing.
WINDOW_DAYS = 30


def time_at_share(rows: DataFrame, time: str, share: float) -> dt.datetime | None:
    """The smallest value of ``time`` that at least ``share`` of the rows don't exceed; exact.

    The day is found first, then the minute, then the moment, so that few counts reach the driver and nothing is sorted as a whole.
    """
    rows = rows.select(F.col(time).alias("t")).where("t IS NOT NULL")
    need, at = None, None
    for unit in ("day", "minute", "microsecond"):
        part = F.date_trunc(unit, F.col("t"))
        counts = sorted(map(tuple, rows.groupBy(part).agg(F.count(F.lit(1))).collect()))
        if need is None:
            total = sum(n for _, n in counts)
            need = -(-total * round(share * 1000) // 1000)
        for at, n in counts:
            if n >= need:
                break
            need -= n
        if at is not None:
            rows = rows.where(part == F.lit(at))
    return at


def discharge_history(fact: DataFrame) -> DataFrame:
    """Per patient and day with a discharge, how many the patient had in the :data:`HISTORY` before that day.

    Windows run over days, not discharges, so a patient with very many stays has no more rows than the calendar has days.
    """
    day = F.unix_date(F.to_date("discharge_ts")).alias("day")
    daily = fact.groupBy(F.col("patient_id").alias("person"), day).agg(F.count(F.lit(1)).alias("n"))
    before = lambda days: F.coalesce(F.sum("n").over(Window.partitionBy("person").orderBy("day").rangeBetween(-days, -1)), F.lit(0))
    return daily.select("person", "day", *(before(days).alias(f"past_{days}") for days in HISTORY))


def known_at_discharge(fact: DataFrame, enc: DataFrame) -> DataFrame:
    """The fact's key and flag with ``facts``, numbers known on the day of discharge: source, class, length of stay and history."""
    stays = enc.where("admit_ts <= discharge_ts").groupBy(*INDEX_KEY).agg(F.min("admit_ts").alias("admitted"))
    same = [F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}")) for c in INDEX_KEY]
    rows = fact.alias("f").join(stays.alias("s"), same, "left").select("f.*", "admitted")
    past = discharge_history(fact)
    rows = rows.join(past, rows["patient_id"].eqNullSafe(past["person"]) & (F.unix_date(F.to_date("discharge_ts")) == F.col("day")), "left")
    days = F.coalesce(F.timestamp_diff("MINUTE", F.col("admitted"), F.col("discharge_ts")) / 1440, F.lit(0))
    yes = lambda test: F.coalesce(test.cast("double"), F.lit(0.0))
    source, inpatient = F.col("source_system"), F.col("origin_class") == "INPATIENT"
    history: list[Column] = []
    for n in HISTORY:
        count = F.coalesce(F.col(f"past_{n}"), F.lit(0))
        history += [F.log1p(count), yes(count > 0)]
    facts = F.array(yes(source == "CSV"), yes(source == "CCDA"), yes(inpatient), yes(inpatient & (source == "CSV")), F.log1p(days), *history)
    return rows.select(*INDEX_KEY, "readmitted_in_30days_flag", facts.alias("facts"))


def readmission_risk(fact: DataFrame, enc: DataFrame) -> DataFrame:
    """Score every row of the readmission ``fact`` by a logistic model of past discharges.

    The earliest :data:`PAST` of the discharges lie before a cut-off. The model learns from those whose 30 days were over by
    then; ``holdout`` marks the discharges after it. If nothing can be learned, all have the same risk.
    """
    rows = known_at_discharge(fact, enc)
    cut = time_at_share(fact, "discharge_ts", PAST)
    holdout = F.lit(False) if cut is None else F.col("discharge_ts") > F.lit(cut)
    out = [*INDEX_KEY, "readmitted_in_30days_flag", holdout.alias("holdout")]
    flags = {}
    if cut is not None:
        past = rows.where(F.col("discharge_ts") <= F.lit(cut - dt.timedelta(days=WINDOW_DAYS)))
        flags = dict(past.groupBy("readmitted_in_30days_flag").count().collect())
    if len(flags) < 2:
        return rows.select(*out, F.lit(float(next(iter(flags), 0.5))).alias("risk"))
    vectors = lambda x: x.withColumn("features", array_to_vector("facts"))
    learner = LogisticRegression(labelCol="readmitted_in_30days_flag", regParam=1e-3)
    scored = learner.fit(vectors(past)).transform(vectors(rows))
    return scored.select(*out, vector_to_array("probability")[1].alias("risk"))
