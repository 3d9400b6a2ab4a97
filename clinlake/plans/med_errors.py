"""Gold: medication and order errors, linked to encounters, with monthly rates per
1,000 members and per 1,000 encounters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import blank_to_null, md5_of
from clinlake.functions.times import csv_wall, month_start, utc_wall
from clinlake.operators.dedup import descending, nulls_last, pick_one
from clinlake.operators.timejoin import interval_join_left
from clinlake.plans.bundle import Bronze
from clinlake.plans.silver import resolve_master_id

ERROR_COLUMNS = ["error_id", "encounter_key", "patient_key", "incident_datetime", "error_type", "error_rule_code",
                 "severity", "reaction", "ordering_provider_id", "condition_code", "source_system"]
# Reference SQL (DuckDB) for errors linked to encounters over views ``medical_errors_dedup``
# and ``encounters_unified``: the plain point-in-padded-interval left join (48 hours).
ERRORS_WITH_ENCOUNTER_SQL = """
SELECT e.error_id, u.encounter_key, e.patient_key, e.incident_datetime, e.error_type, e.error_rule_code,
       e.severity, e.reaction, e.ordering_provider_id, e.condition_code, e.source_system,
       u.admit_datetime, u.discharge_datetime
FROM medical_errors_dedup e LEFT JOIN encounters_unified u
  ON u.patient_key = e.patient_key AND u.admit_datetime - INTERVAL 48 HOUR <= e.incident_datetime
 AND e.incident_datetime <= coalesce(u.discharge_datetime, u.admit_datetime) + INTERVAL 48 HOUR
"""
# Reference SQL (DuckDB) for drug-allergy conflicts over views ``medications_unified`` and
# ``silver_allergy``: every same-patient pair, then the literal containment test.
DRUG_ALLERGY_CONFLICTS_SQL = """
SELECT md5(coalesce(m.patient_key, '') || coalesce(upper(m.med_code_or_text), '') || coalesce(a.standard_display, '')
           || coalesce(a.reaction_text, '') || coalesce(a.severity, '')) AS error_id,
       CAST(NULL AS VARCHAR) AS encounter_key, m.patient_key, m.start_dt AS incident_datetime,
       'MEDICATION' AS error_type, 'DRUG_ALLERGY_CONFLICT' AS error_rule_code, a.severity,
       a.reaction_text AS reaction, CAST(NULL AS VARCHAR) AS ordering_provider_id,
       CAST(NULL AS VARCHAR) AS condition_code, 'UNIFIED' AS source_system
FROM medications_unified m JOIN silver_allergy a ON a.mpi_id = m.patient_key
WHERE trim(coalesce(a.standard_display, '')) <> ''
  AND contains(upper(m.med_code_or_text), upper(a.standard_display))
"""

# Reference SQL (DuckDB) for contraindications over views ``medications_unified``,
# ``drug_rules`` and ``diagnoses_unified``.
CONTRAINDICATIONS_SQL = """
SELECT md5(coalesce(m.patient_key, '') || coalesce(m.med_code_or_text, '') || coalesce(r.contra_dx_code, '')
           || 'CONTRA') AS error_id,
       CAST(NULL AS VARCHAR) AS encounter_key, m.patient_key, m.start_dt AS incident_datetime,
       'MEDICATION' AS error_type, r.rule_id AS error_rule_code, CAST(NULL AS VARCHAR) AS severity,
       CAST(NULL AS VARCHAR) AS reaction, CAST(NULL AS VARCHAR) AS ordering_provider_id,
       d.code AS condition_code, 'UNIFIED' AS source_system
FROM medications_unified m
JOIN drug_rules r ON trim(coalesce(r.drug_text_or_code, '')) <> '' AND contains(m.med_code_or_text, r.drug_text_or_code)
JOIN diagnoses_unified d ON d.patient_key = m.patient_key AND upper(d.code) = upper(r.contra_dx_code)
WHERE trim(coalesce(r.contra_dx_code, '')) <> '' AND trim(coalesce(d.code, '')) <> ''
"""


def _null(t: str = "string") -> Column:
    return F.lit(None).cast(t)


def medications_unified(b: Bronze, xwalk: DataFrame) -> DataFrame:
    """CSV and C-CDA medications: patient_key, med_code_or_text (code and description) and start."""
    m = b.csv("medications").select(F.col("patient").alias("_pid"), F.col("code"), F.col("description"),
                                    csv_wall(F.col("start")).alias("start_dt"))
    csv = resolve_master_id(m, xwalk, "_pid", "CSV", "MPI-CSV-", out="patient_key")
    c = b.ccda_domain("medications").select(F.col("patient_id").alias("_pid"), "code", "description",
                                            F.col("start_iso").alias("start_dt"))
    ccda = resolve_master_id(c, xwalk, "_pid", "CCDA", None, out="patient_key")
    text = F.concat_ws(" ", blank_to_null(F.col("code")), blank_to_null(F.col("description")))
    cols = ["patient_key", text.alias("med_code_or_text"), "start_dt"]
    return csv.select(*cols).unionByName(ccda.select(*cols))


def diagnoses_unified(b: Bronze, xwalk: DataFrame) -> DataFrame:
    csv = resolve_master_id(b.csv("conditions").select(F.col("patient").alias("_pid"), "code"), xwalk, "_pid",
                            "CSV", "MPI-CSV-", out="patient_key")
    hl7 = resolve_master_id(b.hl7_segment("hl7_dg1").select(F.col("patient_id").alias("_pid"),
                                                            F.col("diagnosis_code").alias("code")),
                            xwalk, "_pid", "HL7", "MPI-HL7-", out="patient_key")
    ccda = resolve_master_id(b.ccda_domain("problems").select(F.col("patient_id").alias("_pid"), "code"), xwalk,
                             "_pid", "CCDA", None, out="patient_key")
    return csv.select("patient_key", "code").unionByName(hl7.select("patient_key", "code")).unionByName(
        ccda.select("patient_key", "code"))


def _mentions(meds: DataFrame, terms: DataFrame) -> DataFrame:
    """Medications joined with the rows of ``terms`` of the same patient whose ``_term`` is in ``_text``.

    Texts are compared once per patient, distinct text and distinct term. A patient has few of
    these however many rows there are, and rows then meet on the patient with the text or
    term, so the rows of one patient spread over many tasks.
    """
    texts = meds.select("patient_key", "_text").distinct()
    pairs = texts.join(terms.select("patient_key", "_term").distinct(), "patient_key").filter(F.col("_text").contains(F.col("_term")))
    return meds.join(pairs, ["patient_key", "_text"]).join(terms, ["patient_key", "_term"])


def drug_allergy_conflicts(meds: DataFrame, allergies: DataFrame) -> DataFrame:
    """Medication-allergy pairs of one patient where the medication text contains the allergen."""
    al = allergies.select(F.col("mpi_id").alias("patient_key"), F.col("standard_display").alias("allergen"),
                          F.upper("standard_display").alias("_term"), F.col("reaction_text").alias("reaction"), "severity")
    j = _mentions(meds.withColumn("_text", F.upper("med_code_or_text")), al.filter(blank_to_null(F.col("allergen")).isNotNull()))
    return j.select(
        md5_of(F.col("patient_key"), F.col("_text"), F.col("allergen"), F.col("reaction"), F.col("severity")).alias(
            "error_id"),
        _null().alias("encounter_key"), "patient_key", F.col("start_dt").alias("incident_datetime"),
        F.lit("MEDICATION").alias("error_type"), F.lit("DRUG_ALLERGY_CONFLICT").alias("error_rule_code"), "severity",
        "reaction", _null().alias("ordering_provider_id"), _null().alias("condition_code"),
        F.lit("UNIFIED").alias("source_system"))


def cancelled_orders(b: Bronze, xwalk: DataFrame) -> DataFrame:
    """Cancelled orders with the ordering provider of their order line.

    That is the line with the same placer number in the same message, else the first one
    anywhere. Order lines are reduced to one per number before the join, so a number that
    many orders share never pairs them all. A blank number links within its message only.
    """
    obr = b.hl7_segment("hl7_obr", keep_key=True).filter(F.upper(F.trim(F.col("result_status"))) == "X").select(
        "filename", "msh_row_number", "placer_order_number", "patient_id", "observation_dt_tz")
    orc = b.hl7_segment("hl7_orc", keep_key=True)
    line = F.struct("ordering_provider_id", "transaction_dt_tz")
    same = orc.groupBy("filename", "msh_row_number", "placer_order_number").agg(
        F.min_by(line, "file_row_number").alias("_same"))
    first = orc.filter(F.col("placer_order_number") != "").groupBy("placer_order_number").agg(
        F.min_by(line, F.struct("filename", "file_row_number")).alias("_first"))
    j = obr.join(same, ["filename", "msh_row_number", "placer_order_number"], "left").join(first, "placer_order_number", "left")
    j = j.withColumn("_order", F.coalesce("_same", "_first"))
    linked = resolve_master_id(j, xwalk, "patient_id", "HL7", "MPI-HL7-", out="patient_key")
    return linked.select(
        F.md5(F.concat(F.coalesce(F.col("placer_order_number"), F.lit("")), F.lit("CANCELLED"))).alias("error_id"),
        _null().alias("encounter_key"), "patient_key",
        utc_wall(F.coalesce(F.col("observation_dt_tz"), F.col("_order.transaction_dt_tz"))).alias("incident_datetime"),
        F.lit("PROCEDURE").alias("error_type"), F.lit("ORDER_CANCELLED").alias("error_rule_code"),
        _null().alias("severity"), _null().alias("reaction"), F.col("_order.ordering_provider_id").alias("ordering_provider_id"),
        _null().alias("condition_code"), F.lit("HL7").alias("source_system"))


def contraindication_rules(rules: DataFrame) -> DataFrame:
    return rules.select("drug_text_or_code", "contra_dx_code", "rule_id", "rule_desc")


def contraindications(meds: DataFrame, rules: DataFrame, dx: DataFrame) -> DataFrame:
    """Medications matching a rule's drug whose patient has the rule's diagnosis.

    Rules meet the diagnoses on the code first, which leaves each patient's own few rules to
    look for in the patient's medications.
    """
    r = rules.select(F.col("drug_text_or_code").alias("_term"), F.col("contra_dx_code").alias("_dx"), "rule_id",
                     F.upper("contra_dx_code").alias("_udx"))
    r = r.filter(blank_to_null(F.col("_term")).isNotNull() & blank_to_null(F.col("_dx")).isNotNull())
    d = dx.select("patient_key", F.col("code").alias("condition_code"), F.upper("code").alias("_udx"))
    j = _mentions(meds.withColumn("_text", F.col("med_code_or_text")), d.join(r, "_udx"))
    return j.select(
        md5_of(F.col("patient_key"), F.col("med_code_or_text"), F.col("_dx"), F.lit("CONTRA")).alias("error_id"),
        _null().alias("encounter_key"), "patient_key", F.col("start_dt").alias("incident_datetime"),
        F.lit("MEDICATION").alias("error_type"), F.col("rule_id").alias("error_rule_code"), _null().alias("severity"),
        _null().alias("reaction"), _null().alias("ordering_provider_id"), "condition_code",
        F.lit("UNIFIED").alias("source_system"))


def medical_errors(dac: DataFrame, cancelled: DataFrame, contra: DataFrame) -> DataFrame:
    return dac.select(ERROR_COLUMNS).unionByName(cancelled.select(ERROR_COLUMNS)).unionByName(
        contra.select(ERROR_COLUMNS))


def medical_errors_dedup(errors: DataFrame) -> DataFrame:
    inc = F.col("incident_datetime")
    order = [inc.isNull(), descending(inc)] + [x for c in ("error_rule_code", "patient_key", "source_system")
                                               for x in nulls_last(F.col(c))]
    return pick_one(errors, ["error_id"], order)


def encounters_unified(enc_union: DataFrame) -> DataFrame:
    return enc_union.select(F.col("encounter_id").alias("encounter_key"), F.col("mpi_id").alias("patient_key"),
                            utc_wall(F.col("admit_ts")).alias("admit_datetime"),
                            utc_wall(F.col("discharge_ts")).alias("discharge_datetime"))


def errors_with_encounter(errors: DataFrame, encounters: DataFrame, hours: int = 48) -> DataFrame:
    pad = F.make_interval(hours=F.lit(hours))
    iv = encounters.filter(F.col("admit_datetime").isNotNull()).select(
        "patient_key", F.col("encounter_key").alias("_ekey"), F.col("admit_datetime").alias("_admit"),
        F.col("discharge_datetime").alias("_disch"), (F.col("admit_datetime") - pad).alias("_lo"),
        (F.coalesce(F.col("discharge_datetime"), F.col("admit_datetime")) + pad).alias("_hi"))
    j = interval_join_left(errors.drop("encounter_key"), iv, "patient_key", "incident_datetime", "_lo", "_hi")
    return j.select(*[F.col("_ekey").alias(c) if c == "encounter_key" else F.col(c) for c in ERROR_COLUMNS],
                    F.col("_admit").alias("admit_datetime"), F.col("_disch").alias("discharge_datetime"))


def errors_in_horizon(errors: DataFrame, start="2008-01-01", as_of=None) -> DataFrame:
    hi = F.lit(as_of).cast("timestamp_ntz") if as_of is not None else F.current_timestamp().cast("timestamp_ntz")
    return errors.filter((F.col("incident_datetime") >= F.lit(start).cast("timestamp_ntz"))
                         & (F.col("incident_datetime") <= hi))


def errors_enriched(linked: DataFrame) -> DataFrame:
    return linked.fillna("UNKNOWN", subset=["severity", "reaction", "ordering_provider_id"])


def errors_monthly(enriched: DataFrame) -> DataFrame:
    return (enriched.filter(F.col("incident_datetime").isNotNull())
            .groupBy(month_start(F.col("incident_datetime")).alias("month")).agg(F.count(F.lit(1)).alias("errors")))


def members_monthly(encounters: DataFrame) -> DataFrame:
    return (encounters.filter(F.col("admit_datetime").isNotNull())
            .groupBy(month_start(F.col("admit_datetime")).alias("month"))
            .agg(F.countDistinct("patient_key").cast("long").alias("members")))


def admissions_monthly(encounters: DataFrame) -> DataFrame:
    return (encounters.filter(F.col("admit_datetime").isNotNull())
            .groupBy(month_start(F.col("admit_datetime")).alias("month"))
            .agg(F.countDistinct("encounter_key").cast("long").alias("admissions")))


def _rate(num: str, den: str, out: str, per: int) -> Column:
    return F.when(F.col(den).isNull() | (F.col(den) == 0), F.lit(0.0)).otherwise(
        F.col(num).cast("double") * per / F.col(den).cast("double")).alias(out)


def errors_per_members(monthly: DataFrame, members: DataFrame, per: int = 1000) -> DataFrame:
    return monthly.join(members, "month", "left").select("month", "errors", "members",
                                                          _rate("errors", "members", "errors_per_1000_members", per))


def errors_per_encounters(monthly: DataFrame, admissions: DataFrame, per: int = 1000) -> DataFrame:
    return monthly.join(admissions, "month", "left").select(
        "month", "errors", "admissions", _rate("errors", "admissions", "errors_per_1000_encounters", per))
