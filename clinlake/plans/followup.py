"""Gold: post-discharge follow-up within a window of hours, by month, provider,
facility and payer.

The first contact after a notification is a forward as-of join and readmissions are a
bucketed band join (:mod:`clinlake.operators.timejoin`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import blank_to_null
from clinlake.functions.times import iso_instant, month_start, utc_instant
from clinlake.operators.dedup import descending, nulls_last, pick_one
from clinlake.operators.timejoin import band_pairs_hours, first_at_or_after, hour_index
from clinlake.plans.bundle import Bronze
from clinlake.plans.silver import _code_at_start, on_master_ids, with_own_id

# Words in a care plan's reason or description that mark a follow-up contact.
FOLLOW_UP_PATTERN = r"(?i)(phone|call|outreach|follow-up|appt)"
NOTIF_KEY = ["mpi_id", "encounter_id", "notif_ts", "source_system"]

# Reference SQL (DuckDB, times as UTC wall clock) for readmission pairs over a view
# ``encounter_union``: the plain self-join within 168 hour boundaries.
READMIT_PAIRS_FROM_ENCOUNTERS_SQL = """
SELECT a.mpi_id, a.encounter_id AS index_encounter_id, a.discharge_ts AS index_discharge_ts,
       b.encounter_id AS readmit_encounter_id, b.admit_ts AS readmit_admit_ts,
       date_diff('hour', date_trunc('hour', a.discharge_ts), date_trunc('hour', b.admit_ts)) AS hours_between
FROM encounter_union a JOIN encounter_union b ON a.mpi_id = b.mpi_id
WHERE b.admit_ts > a.discharge_ts
  AND date_diff('hour', date_trunc('hour', a.discharge_ts), date_trunc('hour', b.admit_ts)) <= 168
"""

# Reference SQL (DuckDB) for the first contact over views ``discharge_notifications`` and
# ``post_discharge_contacts``: every later contact of the patient, then the earliest.
FIRST_CONTACT_SQL = """
WITH n AS (SELECT DISTINCT mpi_id, encounter_id, notif_ts, source_system FROM discharge_notifications),
j AS (
  SELECT n.*, c.contact_ts, c.contact_type,
         row_number() OVER (PARTITION BY n.mpi_id, n.encounter_id, n.notif_ts, n.source_system
                            ORDER BY c.contact_ts, c.contact_type) AS rn
  FROM n LEFT JOIN post_discharge_contacts c ON c.mpi_id = n.mpi_id AND c.contact_ts >= n.notif_ts)
SELECT mpi_id, encounter_id, notif_ts, source_system, contact_ts AS first_contact_ts,
       contact_type AS first_contact_type,
       date_diff('hour', date_trunc('hour', notif_ts), date_trunc('hour', contact_ts)) AS hours_to_contact
FROM j WHERE rn = 1
"""


def notifications_of(b: Bronze, source: str, *more: str) -> DataFrame:
    """Discharge notifications of one feed, under the feed's own person ids, with ``more`` of its columns."""
    if source == "HL7":
        evn = (b.hl7_segment("hl7_evn", keep_key=True).filter(F.col("event_type_code").endswith("A03"))
               .select("filename", "msh_row_number", "patient_id", "event_occurred_tz"))
        pv1 = b.hl7_segment("hl7_pv1", keep_key=True).select("filename", "msh_row_number", "visit_number")
        return evn.join(pv1, ["filename", "msh_row_number"]).select(
            *with_own_id("HL7", F.col("patient_id"), "MPI-HL7-"), F.col("visit_number").alias("encounter_id"),
            F.col("event_occurred_tz").alias("notif_ts"), F.lit("HL7_A03").alias("notif_type"), *more)
    return b.ccda_domain("plan_of_care").select(
        *with_own_id("CCDA", F.col("patient_id")), _code_at_start(F.col("code"), F.col("start_iso")).alias("encounter_id"),
        utc_instant(F.col("start_iso")).alias("notif_ts"), F.lit("CCDA_DISCHARGE_INST").alias("notif_type"), *more)


def discharge_notifications(b: Bronze, xwalk: DataFrame) -> DataFrame:
    records = notifications_of(b, "HL7").unionByName(notifications_of(b, "CCDA"))
    return on_master_ids(records, xwalk).select("mpi_id", "encounter_id", "notif_ts", "source_system", "notif_type")


def care_plan_contacts(b: Bronze) -> DataFrame:
    """Care plans as contacts, under the extracts' own person ids."""
    reason = F.coalesce(blank_to_null(F.col("reasondescription")), F.col("description"))
    follow_up = F.coalesce(reason, F.lit("")).rlike(FOLLOW_UP_PATTERN)
    return b.csv("careplans").select(
        *with_own_id("CSV", F.col("patient"), "MPI-CSV-"), F.col("encounter").alias("encounter_id"),
        iso_instant(F.col("start")).alias("contact_ts"), F.when(follow_up, "FOLLOW_UP").otherwise("OTHER").alias("contact_type")
    ).filter(F.col("contact_ts").isNotNull())


def post_discharge_contacts(b: Bronze, xwalk: DataFrame) -> DataFrame:
    return on_master_ids(care_plan_contacts(b), xwalk).select(
        "mpi_id", "encounter_id", "contact_ts", "contact_type", "source_system")


def first_contact(notifs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per distinct notification, the same patient's first contact at or after it."""
    probes = notifs.select(*NOTIF_KEY).distinct()
    fc = first_at_or_after(probes, contacts, "mpi_id", "notif_ts", "contact_ts", "contact_type")
    return fc.select(*NOTIF_KEY, F.col("first_ts").alias("first_contact_ts"),
                     F.col("first_payload").alias("first_contact_type"),
                     (hour_index(F.col("first_ts")) - hour_index(F.col("notif_ts"))).alias("hours_to_contact"))


def readmit_pairs(enc: DataFrame, hours: int = 168) -> DataFrame:
    left = enc.select("mpi_id", F.col("encounter_id").alias("index_encounter_id"),
                      F.col("discharge_ts").alias("index_discharge_ts"))
    right = enc.select("mpi_id", F.col("encounter_id").alias("readmit_encounter_id"),
                       F.col("admit_ts").alias("readmit_admit_ts"))
    return band_pairs_hours(left, right, "mpi_id", "index_discharge_ts", "readmit_admit_ts", hours).select(
        "mpi_id", "index_encounter_id", "index_discharge_ts", "readmit_encounter_id", "readmit_admit_ts",
        "hours_between")


def readmitted_encounters(enc: DataFrame, hours: int = 168) -> DataFrame:
    """``(mpi_id, encounter_id)`` of discharges with a later admission within ``hours``.

    Only the next admission is looked up; if that one is too late, so are all others.
    """
    left = enc.select("mpi_id", "encounter_id", "discharge_ts",
                      (F.col("discharge_ts") + F.expr("INTERVAL '0.000001' SECOND")).alias("_after")).dropna(subset=["mpi_id", "discharge_ts"])
    nxt = first_at_or_after(left, enc, "mpi_id", "_after", "admit_ts", "encounter_id")
    near = hour_index(F.col("first_ts")) - hour_index(F.col("discharge_ts")) <= hours
    return nxt.filter(near).select("mpi_id", "encounter_id").distinct()


def followup_flags(fc: DataFrame, enc: DataFrame, hours: int = 168) -> DataFrame:
    """Whether each notification was followed by a contact, and by an admission, within ``hours``."""
    readm = readmitted_encounters(enc, hours).withColumn("_r", F.lit(1))
    j = fc.join(readm, ["mpi_id", "encounter_id"], "left")
    return j.select(*NOTIF_KEY, "first_contact_ts", "hours_to_contact",
                    F.when(F.col("hours_to_contact").isNotNull() & (F.col("hours_to_contact") <= hours), 1)
                    .otherwise(0).cast("int").alias("followed_up_flag"),
                    F.when(F.col("_r").isNotNull(), 1).otherwise(0).cast("int").alias("readmitted_flag"))


def followup_monthly(flags: DataFrame, enc: DataFrame) -> DataFrame:
    cand = (enc.filter(F.col("mpi_id").isNotNull() & F.col("encounter_id").isNotNull())
            .select("mpi_id", "encounter_id", "admit_ts", "provider_id", "facility_id", "payer_id"))
    order = [F.col("admit_ts").isNull(), descending(F.col("admit_ts"))] + [
        x for c in ("provider_id", "facility_id", "payer_id") for x in nulls_last(F.col(c))]
    latest = pick_one(cand, ["mpi_id", "encounter_id"], order).drop("admit_ts")
    j = flags.join(latest, ["mpi_id", "encounter_id"], "left").withColumn("month", month_start(F.col("notif_ts")))
    elig = F.col("readmitted_flag") == 0
    agg = j.groupBy("month", "provider_id", "facility_id", "payer_id").agg(
        F.count(F.lit(1)).alias("notifications"), F.count_if(elig).alias("eligible"),
        F.count_if(elig & (F.col("followed_up_flag") == 1)).alias("followed_up"))
    pct = F.when(F.col("eligible") > 0,
                 F.round(F.col("followed_up").cast("decimal(38,10)") * 100 / F.col("eligible"), 2)).cast("double")
    return agg.select("month", "provider_id", "facility_id", "payer_id", "notifications", "eligible", "followed_up",
                      pct.alias("followup_pct"))


def followup_recent(flags: DataFrame, as_of, days: int = 30) -> DataFrame:
    as_of_c = F.lit(as_of).cast("timestamp")
    lo = as_of_c - F.make_interval(days=F.lit(days))
    return (flags.filter((F.col("notif_ts") >= lo) & (F.col("notif_ts") <= as_of_c))
            .orderBy(F.col("notif_ts").desc_nulls_last(), F.col("mpi_id").asc_nulls_last(),
                     F.col("encounter_id").asc_nulls_last()))
