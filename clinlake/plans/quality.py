"""Data-quality checks over silver and gold tables: null rates, uniqueness, link
coverage, time bounds, placeholder counts, ratio sanity and crosswalk health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dq_nulls_by_source(df: DataFrame, col: str = "event_dt", by: str = "source_system") -> DataFrame:
    agg = df.groupBy(by).agg(F.count_if(F.col(col).isNull()).alias("null_event_rows"),
                             F.count(F.lit(1)).alias("total_rows"))
    return agg.filter(F.col("null_event_rows") > 0)


def dq_latest_rows(silver_allergy: DataFrame, n: int = 20) -> DataFrame:
    """The n most recent HL7 allergy rows, ranked."""
    top = (silver_allergy.filter(F.col("source_system") == "HL7")
           .orderBy(F.col("event_dt").desc_nulls_last(), F.col("mpi_id").asc_nulls_last(),
                    F.col("code").asc_nulls_last()).limit(n))
    w = Window.orderBy(F.col("event_dt").desc_nulls_last(), F.col("mpi_id").asc_nulls_last(),
                       F.col("code").asc_nulls_last())
    # ``top`` holds at most n rows, so the global ranking window runs over n rows.
    return top.select(F.row_number().over(w).alias("rank"), "mpi_id", "event_dt", "code", "standard_display",
                      "severity")


def dq_key_uniqueness(tables: dict[str, tuple[DataFrame, list]]) -> DataFrame:
    """Row count against distinct key count (NULL parts count as a value), per table."""
    parts = []
    for name, (df, key) in tables.items():
        k = F.struct(*[F.coalesce(c.cast("string"), F.lit("\u0000NULL")) if not isinstance(c, str)
                       else F.coalesce(F.col(c).cast("string"), F.lit("\u0000NULL")) for c in key])
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct(k).alias("distinct_keys"))
                     .select(F.lit(name).alias("table_name"), F.col("row_count").cast("long"),
                             F.col("distinct_keys").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dq_link_coverage(linked: DataFrame, key: str = "encounter_key") -> DataFrame:
    return linked.agg(F.count_if(F.col(key).isNotNull()).alias("linked_rows"),
                      F.count_if(F.col(key).isNull()).alias("unlinked_rows"))


def dq_time_bounds(df: DataFrame, col: str = "incident_datetime") -> DataFrame:
    return df.agg(F.min(col).alias("min_incident"), F.max(col).alias("max_incident"))


def dq_unknown_counts(df: DataFrame, cols=("severity", "reaction", "ordering_provider_id"),
                      names=("unknown_severity", "unknown_reaction", "unknown_provider")) -> DataFrame:
    return df.agg(*[F.count_if(F.coalesce(F.col(c), F.lit("UNKNOWN")) == "UNKNOWN").alias(n)
                    for c, n in zip(cols, names)])


def dq_ratio_profile(kpi: DataFrame) -> DataFrame:
    r = F.col("coverage_month_ratio")
    return kpi.agg(F.count_if(r < 1).alias("below_one"), F.count_if(r == 1).alias("equal_one"),
                   F.count(F.lit(1)).alias("total_rows"))


SLICE_KEY = ["month", "clinical_group", "gender", "city", "state", "organization_id", "provider_id"]


def dq_ratio_violations(kpi: DataFrame) -> DataFrame:
    bad = ((F.col("patients_vaccinated_group") > F.col("patients_vaccinated_any"))
           | (F.col("patients_group_to_date") > F.col("patients_any_to_date")))
    return kpi.filter(bad).select(*SLICE_KEY)


def dq_small_denominators(kpi: DataFrame) -> DataFrame:
    return kpi.filter(F.col("patients_vaccinated_any").between(1, 3)).select(*SLICE_KEY, "patients_vaccinated_any")


def dq_crosswalk(xwalk: DataFrame) -> DataFrame:
    """One row per check on the facility crosswalk."""
    name = F.col("facility_name")
    sp = F.col("source_priority")
    counts = xwalk.agg(
        F.count_if(name.isNull() | (F.trim(name) == "")).alias("blank_name"),
        F.count_if(sp == "CSV").alias("csv_only"), F.count_if(sp == "HL7").alias("hl7_only"),
        F.count_if(sp == "CSV>HL7").alias("both"),
        F.count_if(F.col("hl7_facility_id").isNull() | F.col("csv_facility_id").isNull()).alias("unmatched"))
    dup = (xwalk.groupBy(name).count().filter(F.col("count") > 1)
           .agg(F.count(F.lit(1)).cast("long").alias("value"))
           .select(F.lit("duplicate_name").alias("check_name"), "value"))
    checks = ["blank_name", "csv_only", "hl7_only", "both", "unmatched"]
    stack = F.expr("stack(%d, %s) as (check_name, value)" % (
        len(checks), ", ".join(f"'{c}', cast({c} as bigint)" for c in checks)))
    return counts.select(stack).unionByName(dup)


def dq_duplicate_rows(meds: DataFrame) -> DataFrame:
    cols = [c for c in meds.columns if c not in ("src_filename", "src_row_number")]
    g = meds.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    return g.select("patient", "code", "start", F.col("copies").cast("long"))
