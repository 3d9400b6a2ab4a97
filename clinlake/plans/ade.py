"""Gold: adverse drug events from silver allergies, monthly rates per 100 members,
patient histories and top agents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.times import month_start
from clinlake.operators.dedup import descending, nulls_last, pick_one

# Categories and drug names that mark an allergy row as a drug event.
DRUG_CATEGORIES = ["DRUG ALLERGY", "MEDICATION", "MISCELLANEOUS CONTRAINDICATION"]
DRUG_NAMES = ["AMOXICILLIN", "PENICILLIN", "IBUPROFEN", "ASPIRIN", "METFORMIN", "LISINOPRIL", "ATORVASTATIN",
              "WARFARIN", "CODEINE"]
# The silver-level reaction proxy leaves the last two names out.
PROXY_DRUG_NAMES = DRUG_NAMES[:7]
AGENT_SUFFIX = r"\s*(\(SUBSTANCE\)|\(ORGANISM\)|\(FINDING\))\s*"

# Reference SQL (DuckDB) for the monthly rates over a view ``silver_allergy``.
ADE_RATE_MONTHLY_FROM_SILVER_SQL = r"""
WITH ev AS (
  SELECT *,
         CASE WHEN upper(severity) IN ('SEVERE', 'MODERATE', 'MILD') THEN upper(severity) ELSE 'UNKNOWN' END
           AS severity_bkt,
         trim(regexp_replace(upper(coalesce(standard_display, display_group, code, 'UNKNOWN')),
                             '\s*(\(SUBSTANCE\)|\(ORGANISM\)|\(FINDING\))\s*', '', 'g')) AS agent_norm,
         CASE WHEN upper(category) IN ('DRUG ALLERGY', 'MEDICATION', 'MISCELLANEOUS CONTRAINDICATION')
                OR regexp_matches(upper(coalesce(standard_display, '')),
                     'AMOXICILLIN|PENICILLIN|IBUPROFEN|ASPIRIN|METFORMIN|LISINOPRIL|ATORVASTATIN|WARFARIN|CODEINE')
              THEN 1 ELSE 0 END AS is_drug_event
  FROM silver_allergy WHERE event_dt IS NOT NULL),
d AS (
  SELECT *, row_number() OVER (PARTITION BY mpi_id, CAST(event_dt AS DATE), agent_norm
                               ORDER BY event_dt DESC, source_system NULLS LAST, code NULLS LAST,
                                        standard_display NULLS LAST) AS rn
  FROM ev),
m AS (
  SELECT CAST(date_trunc('month', event_dt) AS DATE) AS period_month,
         count(DISTINCT CASE WHEN is_drug_event = 1 THEN agent_norm END) AS ade_events_drug,
         count(DISTINCT agent_norm) AS ade_events_all
  FROM d WHERE rn = 1 GROUP BY 1),
mem AS (
  SELECT CAST(date_trunc('month', event_dt) AS DATE) AS period_month, count(DISTINCT mpi_id) AS members_obs
  FROM silver_allergy WHERE event_dt IS NOT NULL GROUP BY 1)
SELECT period_month, ade_events_drug, ade_events_all, members_obs,
       CASE WHEN members_obs > 0 THEN round(CAST(ade_events_drug AS DECIMAL(38, 10)) * 100 / members_obs, 2) END
         AS ade_per_100_drug,
       CASE WHEN members_obs > 0 THEN round(CAST(ade_events_all AS DECIMAL(38, 10)) * 100 / members_obs, 2) END
         AS ade_per_100_all
FROM m JOIN mem USING (period_month)
"""


def _drug_rule(names: list[str]):
    disp = F.upper(F.coalesce(F.col("standard_display"), F.lit("")))
    by_name = F.lit(False)
    for n in names:
        by_name = by_name | disp.contains(n)
    return F.upper(F.col("category")).isin(DRUG_CATEGORIES) | by_name


def ade_events(silver_allergy: DataFrame) -> DataFrame:
    """Dated allergy rows as event candidates, one per patient, day and agent (latest wins)."""
    sev = F.upper(F.col("severity"))
    agent = F.trim(F.regexp_replace(
        F.upper(F.coalesce(F.col("standard_display"), F.col("display_group"), F.col("code"), F.lit("UNKNOWN"))),
        AGENT_SUFFIX, ""))
    ev = (silver_allergy.filter(F.col("event_dt").isNotNull())
          .withColumn("severity_bkt", F.when(sev.isin("SEVERE", "MODERATE", "MILD"), sev).otherwise("UNKNOWN"))
          .withColumn("agent_norm", agent)
          .withColumn("is_drug_event", F.when(_drug_rule(DRUG_NAMES), 1).otherwise(0).cast("int")))
    cols = ["mpi_id", "event_dt", "code", "standard_display", "display_group", "category", "severity_bkt",
            "agent_norm", "is_drug_event", "source_system"]
    order = [descending(F.col("event_dt"))] + [x for c in ("source_system", "code", "standard_display")
                                                for x in nulls_last(F.col(c))]
    keyed = ev.select(*cols).withColumn("_day", F.to_date("event_dt"))
    return pick_one(keyed, ["mpi_id", "_day", "agent_norm"], order).select(*cols)


def ade_drug_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("is_drug_event") == 1)


def ade_monthly(events: DataFrame, silver_allergy: DataFrame) -> DataFrame:
    ev = events.withColumn("period_month", month_start(F.col("event_dt"))).groupBy("period_month").agg(
        F.countDistinct(F.when(F.col("is_drug_event") == 1, F.col("agent_norm"))).alias("ade_events_drug"),
        F.countDistinct("agent_norm").alias("ade_events_all"))
    mem = (silver_allergy.filter(F.col("event_dt").isNotNull())
           .withColumn("period_month", month_start(F.col("event_dt"))).groupBy("period_month")
           .agg(F.countDistinct("mpi_id").alias("members_obs")))
    return ev.join(mem, "period_month").select(
        "period_month", *[F.col(c).cast("long").alias(c) for c in ("ade_events_drug", "ade_events_all", "members_obs")])


def ade_rate_monthly(monthly: DataFrame) -> DataFrame:
    def per100(c):
        return F.when(F.col("members_obs") > 0, F.round(
            F.col(c).cast("decimal(38,10)") * 100 / F.col("members_obs"), 2)).cast("double")
    return monthly.select("*", per100("ade_events_drug").alias("ade_per_100_drug"),
                          per100("ade_events_all").alias("ade_per_100_all"))


def ade_patient_history(events: DataFrame, as_of) -> DataFrame:
    d = ade_drug_events(events)
    day = F.to_date("event_dt")
    agg = d.groupBy("mpi_id").agg(
        F.min(day).alias("first_ade_date"), F.max(day).alias("last_ade_date"),
        F.count(F.lit(1)).alias("total_ade_events"),
        F.count_if(F.col("severity_bkt") == "SEVERE").alias("total_severe_ade"),
        F.count_if(F.col("severity_bkt") == "MODERATE").alias("total_moderate_ade"),
        F.count_if(F.col("severity_bkt") == "MILD").alias("total_mild_ade"),
        F.countDistinct("agent_norm").alias("distinct_agents"))
    return agg.select("mpi_id", "first_ade_date", "last_ade_date",
                      *[F.col(c).cast("long").alias(c) for c in ("total_ade_events", "total_severe_ade",
                                                                 "total_moderate_ade", "total_mild_ade",
                                                                 "distinct_agents")],
                      F.datediff(F.lit(as_of).cast("date"), F.col("last_ade_date")).alias("days_since_last_ade"))


def ade_patient_month(events: DataFrame) -> DataFrame:
    return (events.withColumn("period_month", month_start(F.col("event_dt"))).groupBy("mpi_id", "period_month")
            .agg(F.count_if(F.col("is_drug_event") == 1).alias("ade_events_drug"),
                 F.count(F.lit(1)).alias("ade_events_all"),
                 F.count_if(F.col("severity_bkt") == "SEVERE").alias("severe_events"),
                 F.count_if(F.col("severity_bkt") == "MODERATE").alias("moderate_events"),
                 F.count_if(F.col("severity_bkt") == "MILD").alias("mild_events")))


def ade_top_agents(events: DataFrame, k: int = 100) -> DataFrame:
    """The k agents with most drug events (ties by name), via a top-k sort."""
    return (ade_drug_events(events).groupBy(F.col("agent_norm").alias("drug_name"))
            .agg(F.count(F.lit(1)).alias("number_of_events"))
            .orderBy(F.col("number_of_events").desc(), F.col("drug_name").asc_nulls_last()).limit(k))


def ade_patient_top_agents(events: DataFrame, k: int = 5) -> DataFrame:
    counts = ade_drug_events(events).groupBy("mpi_id", "agent_norm").agg(F.count(F.lit(1)).alias("event_count"))
    w = Window.partitionBy("mpi_id").orderBy(F.col("event_count").desc(), F.col("agent_norm").asc_nulls_last())
    return counts.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k)


def ade_source_mix(events: DataFrame) -> DataFrame:
    return (events.withColumn("period_month", month_start(F.col("event_dt"))).groupBy("period_month", "source_system")
            .agg(F.count(F.lit(1)).alias("events")))


def ade_severity_mix(events: DataFrame) -> DataFrame:
    return (events.withColumn("period_month", month_start(F.col("event_dt"))).groupBy("period_month", "severity_bkt")
            .agg(F.count(F.lit(1)).alias("events")))


def ade_summary(history: DataFrame, rates: DataFrame, top: DataFrame) -> DataFrame:
    h = history.withColumn("_m", month_start(F.col("last_ade_date")))
    r = rates.withColumnRenamed("period_month", "_m")
    t = top.select("mpi_id", F.col("agent_norm").alias("top_agent"), F.col("event_count").alias("top_agent_event_count"))
    j = h.join(r, "_m", "left").join(t, "mpi_id", "left")
    return (j.select(*[c for c in history.columns], F.col("_m").alias("period_month"), "ade_events_drug",
                     "ade_events_all", "members_obs", "ade_per_100_drug", "ade_per_100_all", "top_agent",
                     "top_agent_event_count")
            .withColumn("period_month", F.when(F.col("members_obs").isNotNull(), F.col("period_month")))
            .orderBy(F.col("mpi_id").asc_nulls_last(), F.col("top_agent_event_count").desc_nulls_last(),
                     F.col("top_agent").asc_nulls_last()))


def adr_proxy(silver_allergy: DataFrame) -> DataFrame:
    return silver_allergy.filter(_drug_rule(PROXY_DRUG_NAMES))
