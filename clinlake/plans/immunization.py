"""Gold: immunization coverage per vaccine group, month and slice (gender, city,
state, organization, provider), monthly and cumulative to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.text import nvl_unknown

# Vaccine (CVX) codes with their clinical group and display name.
VACCINES = [
    ("140", "flu", "Influenza, seasonal, injectable, preservative free"),
    ("33", "ppv", "Pneumococcal polysaccharide vaccine, 23 valent"),
    ("133", "pcv13", "Pneumococcal conjugate vaccine, 13 valent"),
    ("208", "covid19", "SARS-COV-2 (COVID-19) vaccine, mRNA"),
    ("113", "td", "Td (adult), 5 Lf tetanus toxoid, preservative free, adsorbed"),
    ("115", "tdap", "Tdap"),
    ("49", "hib", "Hib (PRP-OMP)"),
    ("62", "hpv", "HPV, quadrivalent"),
    ("52", "hepA_adult", "Hep A, adult"),
    ("83", "hepA_ped", "Hep A, pediatric/adolescent, 2 dose"),
    ("43", "hepB_adult", "Hep B, adult"),
    ("08", "hepB_ped", "Hep B, adolescent or pediatric"),
    ("03", "mmr", "MMR"),
    ("21", "varicella", "Varicella"),
    ("10", "ipv", "IPV"),
    ("20", "dtap", "DTaP"),
    ("119", "rotavirus", "Rotavirus, monovalent"),
    ("114", "meningococcal", "Meningococcal MCV4P"),
    ("121", "zoster", "Zoster vaccine, live"),
]
SLICE = ["gender", "city", "state", "organization_id", "provider_id"]

# Reference SQL (DuckDB) for the coverage table over a view ``immunization_enriched``:
# monthly counts by grouping, to-date counts by correlated distinct counts.
IMMUNIZATION_COVERAGE_SQL = """
WITH e AS (SELECT *, CAST(date_trunc('month', imm_date) AS DATE) AS month FROM immunization_enriched),
g AS (
  SELECT month, clinical_group, gender, city, state, organization_id, provider_id,
         count(DISTINCT patient_id) AS patients_vaccinated_group, count(*) AS doses
  FROM e GROUP BY ALL),
a AS (
  SELECT month, gender, city, state, organization_id, provider_id, count(DISTINCT patient_id) AS patients_vaccinated_any
  FROM e GROUP BY ALL),
m AS (SELECT g.*, a.patients_vaccinated_any FROM g JOIN a USING (month, gender, city, state, organization_id, provider_id)),
t AS (
  SELECT m.*,
    (SELECT count(DISTINCT x.patient_id) FROM e x
      WHERE x.clinical_group = m.clinical_group AND x.gender = m.gender AND x.city = m.city AND x.state = m.state
        AND x.organization_id = m.organization_id AND x.provider_id = m.provider_id AND x.month <= m.month)
      AS patients_group_to_date,
    (SELECT count(DISTINCT x.patient_id) FROM e x
      WHERE x.gender = m.gender AND x.city = m.city AND x.state = m.state
        AND x.organization_id = m.organization_id AND x.provider_id = m.provider_id AND x.month <= m.month)
      AS patients_any_to_date
  FROM m)
SELECT month, clinical_group, gender, city, state, organization_id, provider_id, patients_vaccinated_group,
       patients_vaccinated_any, doses, patients_group_to_date, patients_any_to_date,
       round(patients_vaccinated_group / patients_vaccinated_any, 6) AS coverage_month_ratio,
       round(patients_group_to_date / patients_any_to_date, 6) AS coverage_to_date_ratio
FROM t
"""


def vaccine_lookup(spark) -> DataFrame:
    return spark.createDataFrame(VACCINES, "code string, clinical_group string, vaccine_name string")


def dim_vaccine(imm: DataFrame) -> DataFrame:
    """One row per distinct code: mapped group and name, else 'other' and the smallest description."""
    desc = F.when(F.trim(F.col("description")) != "", F.col("description"))
    codes = imm.groupBy("code").agg(F.min(desc).alias("_desc"))
    # The lookup is a fixed 19-row reference list.
    lk = F.broadcast(vaccine_lookup(imm.sparkSession))
    j = codes.join(lk, "code", "left")
    return j.select("code", F.coalesce(F.col("clinical_group"), F.lit("other")).alias("clinical_group"),
                    F.coalesce(F.col("vaccine_name"), F.col("_desc"), F.lit("Unknown")).alias("vaccine_name"))


def dim_date(imm: DataFrame) -> DataFrame:
    """Every day from the first to the last dose date."""
    b = imm.agg(F.min("imm_date").alias("lo"), F.max("imm_date").alias("hi")).filter(F.col("lo").isNotNull())
    d = b.select(F.explode(F.sequence("lo", "hi")).alias("date_day"))
    return d.select("date_day", F.year("date_day").alias("year"), F.quarter("date_day").alias("quarter"),
                    F.month("date_day").alias("month"), F.dayofmonth("date_day").alias("day"),
                    F.date_format("date_day", "MMM").alias("month_short"),
                    F.date_format("date_day", "EEE").alias("day_short"))


def dim_location(imm: DataFrame) -> DataFrame:
    loc = imm.select("city", "state").distinct()
    return loc.select(F.md5(F.concat_ws("|", "city", "state")).alias("location_key"), "city", "state")


def immunization_enriched(imm: DataFrame, vaccines: DataFrame) -> DataFrame:
    # One row per code, joined on the code only: the dimension grows with the code list.
    j = imm.filter(F.col("imm_date").isNotNull()).join(vaccines, "code", "left")
    return j.select("patient_id", "imm_date", "code", "clinical_group", "vaccine_name",
                    *[nvl_unknown(F.col(c)).alias(c) for c in SLICE])


def coverage_month(enriched: DataFrame) -> DataFrame:
    e = enriched.withColumn("month", F.trunc("imm_date", "month"))
    grp = e.groupBy("month", "clinical_group", *SLICE).agg(
        F.countDistinct("patient_id").alias("patients_vaccinated_group"), F.count(F.lit(1)).alias("doses"))
    anyv = e.groupBy("month", *SLICE).agg(F.countDistinct("patient_id").alias("patients_vaccinated_any"))
    j = grp.join(anyv, ["month", *SLICE])
    return j.select("month", "clinical_group", *SLICE, F.col("patients_vaccinated_group").cast("long"),
                    F.col("patients_vaccinated_any").cast("long"), F.col("doses").cast("long"))


def _to_date(first_seen: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Running count of first-seen patients per key, by month."""
    per_month = first_seen.groupBy(*keys, "month").agg(F.count(F.lit(1)).alias("_new"))
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.withColumn(out, F.sum("_new").over(w).cast("long")).drop("_new")


def coverage_to_date(enriched: DataFrame) -> DataFrame:
    """Cumulative distinct patients per slice and group, by the month each patient is first seen."""
    e = enriched.withColumn("month", F.trunc("imm_date", "month"))
    first_g = e.groupBy("patient_id", "clinical_group", *SLICE).agg(F.min("month").alias("month"))
    first_a = e.groupBy("patient_id", *SLICE).agg(F.min("month").alias("month"))
    cum_g = _to_date(first_g, ["clinical_group", *SLICE], "patients_group_to_date")
    cum_a = _to_date(first_a, SLICE, "patients_any_to_date")
    rows = e.select("month", "clinical_group", *SLICE).distinct()
    # The running counts change only in months with a first-seen patient: take the
    # latest value at or before each row's month.
    g = _latest_at_or_before(rows, cum_g, ["clinical_group", *SLICE], "patients_group_to_date")
    a = _latest_at_or_before(g, cum_a, SLICE, "patients_any_to_date")
    return a.select("month", "clinical_group", *SLICE, "patients_group_to_date", "patients_any_to_date")


def _latest_at_or_before(rows: DataFrame, cum: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Attach the running value of the latest cumulative month at or before each row's month."""
    r = rows.withColumn("_kind", F.lit(1)).withColumn(value, F.lit(None).cast("long"))
    c = cum.select(*keys, "month", value).withColumn("_kind", F.lit(0))
    extra = [x for x in rows.columns if x not in (*keys, "month")]
    for x in extra:
        c = c.withColumn(x, F.lit(None).cast(rows.schema[x].dataType))
    u = r.unionByName(c)
    w = Window.partitionBy(*keys).orderBy("month", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (u.withColumn(value, F.last(value, ignorenulls=True).over(w)).filter(F.col("_kind") == 1)
            .drop("_kind"))


def immunization_coverage(month: DataFrame, to_date: DataFrame) -> DataFrame:
    key = ["month", "clinical_group", *SLICE]
    j = month.join(to_date, key, "left")
    ratio = lambda n, d: F.round(F.col(n).cast("decimal(38,12)") / F.col(d), 6).cast("double")
    return j.select(*key, "patients_vaccinated_group", "patients_vaccinated_any", "doses", "patients_group_to_date",
                    "patients_any_to_date",
                    ratio("patients_vaccinated_group", "patients_vaccinated_any").alias("coverage_month_ratio"),
                    ratio("patients_group_to_date", "patients_any_to_date").alias("coverage_to_date_ratio"))
