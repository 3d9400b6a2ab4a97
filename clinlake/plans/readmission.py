"""Gold: 30-day readmission fact and its patient dimension.

Index stays are known-class discharges; the next admission per class is found by
:func:`clinlake.operators.timejoin.next_within_days` (work cut by patient and calendar
day, no patient-wide window, no pair explosion).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.operators.dedup import pick_one
from clinlake.operators.timejoin import next_within_days
from clinlake.plans.silver import _priority

CLASSES = ["INPATIENT", "OUTPATIENT", "EMERGENCY", "OBSERVATION"]
# Encounter class codes and names, mapped to the four known classes.
CLASS_CODES = {
    "INPATIENT": ["I", "IP", "INPATIENT"],
    "OUTPATIENT": ["O", "OP", "OUTPATIENT"],
    "EMERGENCY": ["E", "ED", "EMERGENCY"],
    "OBSERVATION": ["OBS", "OBSERVATION"],
}


# Reference SQL (DuckDB) for the readmission fact over a view ``silver_encounters``:
# the plain range join, one row per index discharge.
FACT_READMISSION_FROM_ENCOUNTERS_SQL = """
WITH c AS (
  SELECT *, CASE WHEN upper(trim(encounter_class)) IN ('I', 'IP', 'INPATIENT') THEN 'INPATIENT'
                 WHEN upper(trim(encounter_class)) IN ('O', 'OP', 'OUTPATIENT') THEN 'OUTPATIENT'
                 WHEN upper(trim(encounter_class)) IN ('E', 'ED', 'EMERGENCY') THEN 'EMERGENCY'
                 WHEN upper(trim(encounter_class)) IN ('OBS', 'OBSERVATION') THEN 'OBSERVATION'
                 ELSE 'UNKNOWN' END AS class
  FROM silver_encounters),
idx AS (
  SELECT source_system, patient_id, encounter_id, discharge_ts, min(class) AS origin_class
  FROM c WHERE class <> 'UNKNOWN' AND discharge_ts IS NOT NULL
  GROUP BY ALL),
nxt AS (
  SELECT i.source_system, i.patient_id, i.encounter_id, i.discharge_ts, i.origin_class,
         min(a.admit_ts) AS next_any,
         min(a.admit_ts) FILTER (WHERE a.class = 'INPATIENT') AS next_inpatient,
         min(a.admit_ts) FILTER (WHERE a.class = 'OUTPATIENT') AS next_outpatient,
         min(a.admit_ts) FILTER (WHERE a.class = 'EMERGENCY') AS next_emergency,
         min(a.admit_ts) FILTER (WHERE a.class = 'OBSERVATION') AS next_observation
  FROM idx i LEFT JOIN c a
    ON a.patient_id = i.patient_id AND a.class <> 'UNKNOWN'
   AND a.admit_ts > i.discharge_ts AND a.admit_ts <= i.discharge_ts + INTERVAL 30 DAY
  GROUP BY ALL)
SELECT source_system, patient_id, encounter_id, discharge_ts, origin_class,
       (next_any IS NOT NULL)::INT AS readmitted_in_30days_flag,
       (next_inpatient IS NOT NULL)::INT AS readmit_30d_to_inpatient,
       (next_outpatient IS NOT NULL)::INT AS readmit_30d_to_outpatient,
       (next_emergency IS NOT NULL)::INT AS readmit_30d_to_emergency,
       (next_observation IS NOT NULL)::INT AS readmit_30d_to_observation,
       next_any, next_inpatient, next_outpatient, next_emergency, next_observation
FROM nxt
"""


def encounter_class(raw: Column) -> Column:
    c = F.upper(F.trim(raw))
    out = F.lit("UNKNOWN")
    for cls in reversed(CLASSES):
        out = F.when(c.isin(CLASS_CODES[cls]), F.lit(cls)).otherwise(out)
    return out


def classify_encounters(enc: DataFrame) -> DataFrame:
    """Adds ``class`` (the four known classes or UNKNOWN) and ``los_days``."""
    return (enc.withColumn("class", encounter_class(F.col("encounter_class")))
            .withColumn("los_days", F.timestamp_diff("MINUTE", F.col("admit_ts"), F.col("discharge_ts")) / 1440.0))


INDEX_KEY = ["source_system", "patient_id", "encounter_id", "discharge_ts"]


def next_admissions(enc: DataFrame, days: int = 30) -> DataFrame:
    """Per index discharge, the patient's earliest known-class admission within ``days``."""
    c = classify_encounters(enc).filter(F.col("class") != "UNKNOWN")
    index = (c.filter(F.col("discharge_ts").isNotNull()).groupBy(*INDEX_KEY)
             .agg(F.min("class").alias("origin_class")))
    cands = c.filter(F.col("admit_ts").isNotNull()).select("patient_id", "admit_ts", "class")
    nxt = next_within_days(index, cands, "patient_id", "discharge_ts", "admit_ts", CLASSES, "class", days)
    return nxt.select(*INDEX_KEY, "origin_class", F.col("next_any").alias("next_admit_ts_any"),
                      *[F.col(f"next_{k.lower()}").alias(f"next_admit_ts_to_{k.lower()}") for k in CLASSES])


def fact_readmission(enc: DataFrame, days: int = 30) -> DataFrame:
    n = next_admissions(enc, days)
    flag = lambda c: F.when(c, 1).otherwise(0).cast("int")
    dest = [flag(F.col(f"next_admit_ts_to_{k.lower()}").isNotNull()).alias(f"readmit_30d_to_{k.lower()}")
            for k in CLASSES]
    pairs = [flag((F.col("origin_class") == o) & F.col(f"next_admit_ts_to_{d.lower()}").isNotNull())
             .alias(f"{o.lower()}_to_{d.lower()}_readmission_flag") for o in CLASSES for d in CLASSES]
    return n.select(*INDEX_KEY, "origin_class",
                    flag(F.col("next_admit_ts_any").isNotNull()).alias("readmitted_in_30days_flag"), *dest, *pairs,
                    "next_admit_ts_any", *[f"next_admit_ts_to_{k.lower()}" for k in CLASSES])


def normalized_gender(raw: Column) -> Column:
    g = F.upper(F.trim(raw))
    return (F.when(g.isin("M", "MALE"), "MALE").when(g.isin("F", "FEMALE"), "FEMALE")
            .when(g.isin("O", "OTHER"), "OTHER").when(g.isNull() | (g == "") | (g == "UNKNOWN"), "UNKNOWN")
            .otherwise(g))


def dim_patient_readmission(silver_patient: DataFrame, fact: DataFrame) -> DataFrame:
    """Patients present in the fact, one row each, from their best-ranked silver record."""
    ids = fact.select("patient_id").distinct()
    best = pick_one(silver_patient.join(ids, "patient_id", "left_semi"), ["patient_id"],
                    [-_priority(F.col("source_system")), F.col("record_source_id")], largest=True)
    bd = F.to_date(F.col("birth_date"))
    return best.select(
        "patient_id", F.concat_ws(" ", F.col("first_name"), F.col("last_name")).alias("full_name"),
        normalized_gender(F.col("gender")).alias("gender"), bd.alias("birth_date"),
        F.year(bd).alias("birth_year"), F.month(bd).alias("birth_month"), F.dayofmonth(bd).alias("birth_day"),
        F.date_format(bd, "yyyyMMdd").alias("birth_date_key"))
