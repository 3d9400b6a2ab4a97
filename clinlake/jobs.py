"""Runnable jobs: each takes a session and the folder of landed tables and returns
its result as a DataFrame.

The folder holds ``hl7_lines``, ``csv_lines``, ``ccda_docs``, ``allergen_codes`` and
``drug_rules`` as Parquet. Silver tables that several steps of a job read are written
once under the session's shared folder (``spark.checkpoint.dir``) and read back from there; tables that
others read are published in the landing's :class:`~clinlake.sources.sinks.TableStore`.
"""

from __future__ import annotations

import os
import secrets
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans import (ade, bronze_ccda, bronze_csv, census, followup, immunization, matching, med_errors, quality,
                            quarantine, readmission, research, risk, silver)
from clinlake.plans.bundle import Bronze, materialize
from clinlake.sources.landing import Landing
from clinlake.sources.sinks import TableStore, landing_store

# Report dates used when none is given: the end of the landed clinical window.
FOLLOWUP_AS_OF = "2025-06-30 00:00:00"
ADE_AS_OF = "2025-07-01"
ERRORS_AS_OF = "2025-07-01 00:00:00"


class Context:
    """One landing with its bronze, silver and gold DataFrames, built when first used and shared.

    Silver tables are written once, so that raw text is parsed once per job however many
    steps read them.
    """

    def __init__(self, spark: SparkSession, root: str, landing: Landing | None = None):
        self.landing = landing or Landing(spark, root)
        self.b = Bronze(self.landing)
        self.spark, self.root = spark, root

    @cached_property
    def store(self) -> TableStore:
        return landing_store(self.spark, self.root)

    @cached_property
    def xwalk(self) -> DataFrame:
        return materialize(silver.patient_crosswalk(self.b))

    @cached_property
    def silver_allergy(self) -> DataFrame:
        return materialize(silver.silver_allergy(self.b, self.xwalk))

    @cached_property
    def silver_encounters(self) -> DataFrame:
        return materialize(silver.silver_encounters(self.b))

    @cached_property
    def ade_events(self) -> DataFrame:
        return ade.ade_events(self.silver_allergy)

    @cached_property
    def ade_rates(self) -> DataFrame:
        return ade.ade_rate_monthly(ade.ade_monthly(self.ade_events, self.silver_allergy))

    @cached_property
    def encounter_union(self) -> DataFrame:
        return materialize(silver.encounter_union(self.b, self.xwalk))

    @cached_property
    def notifications(self) -> DataFrame:
        return followup.discharge_notifications(self.b, self.xwalk)

    @cached_property
    def contacts(self) -> DataFrame:
        return followup.post_discharge_contacts(self.b, self.xwalk)

    def followup_flags(self, hours: int = 168) -> DataFrame:
        return followup.followup_flags(followup.first_contact(self.notifications, self.contacts), self.encounter_union, hours)

    @cached_property
    def meds(self) -> DataFrame:
        return materialize(med_errors.medications_unified(self.b, self.xwalk))

    @cached_property
    def diagnoses(self) -> DataFrame:
        return med_errors.diagnoses_unified(self.b, self.xwalk)

    @cached_property
    def errors(self) -> DataFrame:
        dac = med_errors.drug_allergy_conflicts(self.meds, self.silver_allergy)
        canc = med_errors.cancelled_orders(self.b, self.xwalk)
        contra = med_errors.contraindications(self.meds, self.landing.drug_rules, self.diagnoses)
        return med_errors.medical_errors(dac, canc, contra)

    @cached_property
    def errors_dedup(self) -> DataFrame:
        return materialize(med_errors.medical_errors_dedup(self.errors))

    @cached_property
    def encounters_unified(self) -> DataFrame:
        return med_errors.encounters_unified(self.encounter_union)

    def errors_linked(self, hours: int = 48) -> DataFrame:
        return med_errors.errors_with_encounter(self.errors_dedup, self.encounters_unified, hours)

    def errors_monthly(self, hours: int = 48) -> DataFrame:
        """Linked errors per month, over the published table of enriched errors."""
        return med_errors.errors_monthly(self.store.overwrite("errors_enriched", med_errors.errors_enriched(self.errors_linked(hours))))

    @cached_property
    def immunizations(self) -> DataFrame:
        return materialize(silver.immunization_union(self.b))

    @cached_property
    def enriched_doses(self) -> DataFrame:
        return immunization.immunization_enriched(self.immunizations, immunization.dim_vaccine(self.immunizations))

    @cached_property
    def coverage(self) -> DataFrame:
        e = self.enriched_doses
        return immunization.immunization_coverage(immunization.coverage_month(e), immunization.coverage_to_date(e))

    def publish_map(self, name: str, links: DataFrame, key: str) -> DataFrame:
        """Merge a crosswalk into its published map; returns the crosswalk of this landing alone."""
        self.store.upsert(name, links, [key])
        return links

    def publish_patients(self) -> DataFrame:
        """Silver patients, published with the time of writing."""
        now = F.current_timestamp().cast("timestamp_ntz")
        rows = silver.silver_patient(self.b).withColumn("created_at", now).withColumn("updated_at", now)
        return self.store.overwrite("silver_patient", rows).drop("created_at", "updated_at")


# -- landing ----------------------------------------------------------------------------

# Reference SQL (DuckDB) for landing_file_list over views of the three landings.
LANDING_FILE_LIST_SQL = """
SELECT filename AS file_name, 'hl7' AS feed, count(*)::BIGINT AS rows,
       count(DISTINCT load_ts)::BIGINT AS deliveries, max(load_ts) AS last_load_ts
FROM hl7_lines GROUP BY filename
UNION ALL
SELECT src_filename, 'csv', count(*)::BIGINT, 1::BIGINT, CAST(NULL AS TIMESTAMP) FROM csv_lines GROUP BY src_filename
UNION ALL
SELECT file_name, 'ccda', count(*)::BIGINT, count(DISTINCT load_ts)::BIGINT, max(load_ts) FROM ccda_docs GROUP BY file_name
"""


def landing_file_list(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file of the three feeds with its row count and delivery times."""
    L = Landing(spark, root)
    hl7 = L.hl7_lines.groupBy(F.col("filename").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("load_ts").alias("deliveries"),
        F.max("load_ts").alias("last_load_ts")).withColumn("feed", F.lit("hl7"))
    csv = L.csv_lines.groupBy(F.col("src_filename").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows")).select(
        "file_name", "rows", F.lit(1).cast("long").alias("deliveries"),
        F.lit(None).cast("timestamp_ntz").alias("last_load_ts"), F.lit("csv").alias("feed"))
    ccda = L.ccda_docs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("load_ts").alias("deliveries"),
        F.max("load_ts").alias("last_load_ts")).withColumn("feed", F.lit("ccda"))
    cols = ["file_name", "feed", F.col("rows").cast("long"), F.col("deliveries").cast("long"), "last_load_ts"]
    return hl7.select(cols).unionByName(csv.select(cols)).unionByName(ccda.select(cols))


# -- CSV bronze ---------------------------------------------------------------------------

def _csv(kind: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return bronze_csv.parse_csv_table(Landing(spark, root).csv_lines, kind)
    job.__name__ = f"csv_{kind}"
    job.__doc__ = f"Bronze {kind} extract parsed from landed CSV lines."
    return job


csv_patients = _csv("patients")
csv_encounters = _csv("encounters")
csv_allergies = _csv("allergies")
csv_immunizations = _csv("immunizations")
csv_medications = _csv("medications")
csv_careplans = _csv("careplans")
csv_conditions = _csv("conditions")
csv_observations = _csv("observations")
csv_organizations = _csv("organizations")
csv_providers = _csv("providers")
csv_payers = _csv("payers")
csv_payer_transitions = _csv("payer_transitions")
csv_procedures = _csv("procedures")
csv_devices = _csv("devices")
csv_supplies = _csv("supplies")
csv_imaging_studies = _csv("imaging_studies")
csv_claims = _csv("claims")
csv_claims_transactions = _csv("claims_transactions")


# -- HL7 bronze -----------------------------------------------------------------------------

def hl7_messages(spark, root):
    """HL7 lines with segment type, message control id and the row of their MSH line."""
    return Bronze(Landing(spark, root)).hl7.messages.drop("segment_part")


def hl7_patient_ids(spark, root):
    """One best patient identifier per HL7 message, from its first PID line."""
    return Bronze(Landing(spark, root)).hl7.patient_ids


def _hl7(name: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return Bronze(Landing(spark, root)).hl7_segment(name)
    job.__name__ = name
    job.__doc__ = f"Typed {name[4:].upper()} segment rows with each message's best patient id."
    return job


hl7_pid = _hl7("hl7_pid")
hl7_evn = _hl7("hl7_evn")
hl7_al1 = _hl7("hl7_al1")
hl7_pv1 = _hl7("hl7_pv1")
hl7_in1 = _hl7("hl7_in1")
hl7_gt1 = _hl7("hl7_gt1")
hl7_dg1 = _hl7("hl7_dg1")
hl7_orc = _hl7("hl7_orc")
hl7_obr = _hl7("hl7_obr")
hl7_obx = _hl7("hl7_obx")
hl7_nte = _hl7("hl7_nte")


# -- C-CDA bronze ---------------------------------------------------------------------------

def _parsed(spark, root):
    return Bronze(Landing(spark, root)).ccda_parsed


def ccda_manifest(spark, root):
    """Ingest manifest: status, reason, per-domain row counts and ids per C-CDA delivery."""
    return bronze_ccda.ccda_manifest(_parsed(spark, root))


def ccda_identifiers(spark, root):
    """Patient id and document id of each parsed C-CDA delivery."""
    return bronze_ccda.ccda_identifiers(_parsed(spark, root))


def ccda_sections(spark, root):
    """Every section of every parsed C-CDA delivery, with title and code."""
    return bronze_ccda.ccda_sections(_parsed(spark, root))


def ccda_narrative_rows(spark, root):
    """Rows of the first narrative table of allergy, plan and social sections."""
    return bronze_ccda.ccda_narrative_rows(_parsed(spark, root))


def ccda_demographics(spark, root):
    """One demographics row per parsed C-CDA delivery."""
    return bronze_ccda.ccda_demographics(_parsed(spark, root))


def _ccda(domain: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return bronze_ccda.domain_table(_parsed(spark, root), domain)
    job.__name__ = f"ccda_{domain}"
    job.__doc__ = f"C-CDA {domain.replace('_', ' ')} entries with document context and typed times."
    return job


ccda_medications = _ccda("medications")
ccda_results = _ccda("results")
ccda_vitals = _ccda("vitals")
ccda_functional_status = _ccda("functional_status")
ccda_problems = _ccda("problems")
ccda_procedures = _ccda("procedures")
ccda_encounters = _ccda("encounters")
ccda_immunizations = _ccda("immunizations")
ccda_allergies = _ccda("allergies")
ccda_plan_of_care = _ccda("plan_of_care")
ccda_social_history = _ccda("social_history")


# -- silver -------------------------------------------------------------------------------

def patient_crosswalk(spark, root):
    """Master patient index linking CSV, HL7 and C-CDA patient ids."""
    c = Context(spark, root)
    return c.publish_map("map_patient_id", c.xwalk, "mpi_id")


def provider_crosswalk(spark, root):
    """Master provider ids linking HL7 doctors and CSV providers on name and organization."""
    c = Context(spark, root)
    return c.publish_map("map_provider_id", materialize(silver.provider_crosswalk(c.b)), "mpi_provider_id")


def facility_crosswalk(spark, root):
    """Master facility ids linking HL7 facilities and CSV organizations on name."""
    c = Context(spark, root)
    return c.publish_map("map_facility_id", materialize(silver.facility_crosswalk(c.b)), "mpi_facility_id")


def payer_crosswalk(spark, root):
    """Master payer ids linking HL7 insurance plans and CSV payers on name."""
    c = Context(spark, root)
    return c.publish_map("map_payer_id", materialize(silver.payer_crosswalk(c.b)), "mpi_payer_id")


def patient_dim(spark, root):
    """Master patients with demographics, preferring their first CSV record."""
    c = Context(spark, root)
    return silver.patient_dim(c.b, c.xwalk)


def silver_patient(spark, root):
    """Patients of all three feeds in one silver layout; repeats stay."""
    return Context(spark, root).publish_patients()


def merge_patients(spark, root):
    """One row per patient of the landing, also merged into the published target, where real values win over placeholders.

    The target keeps patients of earlier landings; the result has those of this one alone.
    """
    c = Context(spark, root)
    rows = materialize(silver.reduce_patients(silver.silver_patient(c.b)))
    c.store.upsert("patient_target", rows, ["patient_id"], "coalesce")
    return silver.merge_patients(None, rows).select(*silver.SILVER_PATIENT_COLUMNS)


def silver_encounters(spark, root):
    """Wall-clock encounters of all three feeds with upper-cased class."""
    return Context(spark, root).silver_encounters


def encounter_union(spark, root):
    """Encounters of all feeds on master patient ids, as instants, with facility, provider, payer."""
    return Context(spark, root).encounter_union


def silver_allergy(spark, root):
    """Normalized allergies of all feeds, one row per patient, code, time and source, stored in this order."""
    c = Context(spark, root)
    return c.store.write_clustered("silver_allergy", silver.silver_allergy(c.b, c.xwalk), ["mpi_id", "event_dt"])


def allergen_code_normalization(spark, root):
    """HL7 allergen codes mapped to standard displays by lookup, then by name patterns."""
    c = Context(spark, root)
    return silver.allergen_code_normalization(c.b, c.landing.allergen_codes)


def allergen_star(spark, root):
    """Allergy facts with the key of their allergen; facts and allergen dimension are published."""
    c = Context(spark, root)
    facts = c.store.overwrite("fact_allergy", silver.allergy_facts(c.silver_allergy))
    c.store.overwrite("dim_allergen", silver.allergen_dimension(facts, c.landing.allergen_codes))
    return facts


def allergen_dimension(spark, root):
    """The allergens that the allergy facts refer to, with standard codes from the lookup."""
    c = Context(spark, root)
    return c.store.overwrite("dim_allergen", silver.allergen_dimension(silver.allergy_facts(c.silver_allergy), c.landing.allergen_codes))


def immunization_union(spark, root):
    """CSV doses with patient, organization and provider, plus C-CDA doses."""
    return Context(spark, root).immunizations


def patient_match_candidates(spark, root):
    """Pairs of master patients that may be one person, for review of the patient map."""
    return matching.match_candidates(Context(spark, root).xwalk)


def facility_daily_census(spark, root):
    """Inpatients present, admitted and discharged per facility and day."""
    return census.facility_daily_census(Context(spark, root).encounter_union)


def research_encounters(spark, root):
    """Encounters without anything that identifies a patient, under the secret in RESEARCH_SECRET or one made for this run."""
    c = Context(spark, root)
    return research.research_encounters(c.encounter_union, silver.patient_dim(c.b, c.xwalk), os.environ.get("RESEARCH_SECRET") or secrets.token_hex(32))


def landing_quarantine(spark, root):
    """Malformed lines and rejected documents of the three feeds with the reason; published for repair."""
    c = Context(spark, root)
    rows = quarantine.landing_quarantine(c.landing.csv_lines, c.landing.hl7_lines, c.landing.ccda_docs, bronze_ccda.ccda_manifest(c.b.ccda_parsed))
    return c.store.overwrite("landing_quarantine", rows)


# -- readmission ---------------------------------------------------------------------------

def next_admissions(spark, root, days: int = 30):
    """Each known-class discharge's earliest later admission within a window, per class."""
    n = readmission.next_admissions(Context(spark, root).silver_encounters, days)
    return n.drop("origin_class")


def fact_readmission(spark, root, days: int = 30):
    """30-day readmission flags per index discharge, overall, by class and by class pair."""
    c = Context(spark, root)
    return c.store.overwrite("fact_readmission", readmission.fact_readmission(c.silver_encounters, days))


def readmission_risk(spark, root):
    """Probability of a readmission within 30 days for every discharge, learned from past ones."""
    c = Context(spark, root)
    return risk.readmission_risk(materialize(readmission.fact_readmission(c.silver_encounters)), c.silver_encounters)


def dim_patient_readmission(spark, root):
    """Patients of the readmission fact with name, gender and birth date parts."""
    c = Context(spark, root)
    fact = readmission.fact_readmission(c.silver_encounters)
    return readmission.dim_patient_readmission(silver.silver_patient(c.b), fact)


# -- follow-up ---------------------------------------------------------------------------------

def discharge_notifications(spark, root):
    """HL7 discharge events and C-CDA plan-of-care rows as discharge notifications."""
    return Context(spark, root).notifications


def post_discharge_contacts(spark, root):
    """CSV care plans as post-discharge contacts, follow-up calls marked."""
    return Context(spark, root).contacts


def first_contact(spark, root):
    """Each notification's first same-patient contact at or after it, with hours between."""
    c = Context(spark, root)
    return followup.first_contact(c.notifications, c.contacts)


def readmit_pairs(spark, root, hours: int = 168):
    """Same-patient discharge and later admission pairs within a number of hours."""
    return followup.readmit_pairs(Context(spark, root).encounter_union, hours)


def followup_flags(spark, root, hours: int = 168):
    """Follow-up and readmission flags per discharge notification."""
    return Context(spark, root).followup_flags(hours)


def followup_monthly(spark, root, hours: int = 168):
    """Monthly follow-up rate by provider, facility and payer."""
    c = Context(spark, root)
    return followup.followup_monthly(c.followup_flags(hours), c.encounter_union)


def followup_recent(spark, root, as_of: str = FOLLOWUP_AS_OF, days: int = 30):
    """Recent discharge notifications with their flags, newest first."""
    return followup.followup_recent(Context(spark, root).followup_flags(), as_of, days)


# -- adverse drug events ---------------------------------------------------------------------

def ade_events(spark, root):
    """Dated allergy rows as adverse-event candidates, one per patient, day and agent.

    Those that a drug may have caused are published on their own.
    """
    c = Context(spark, root)
    events = materialize(c.ade_events)
    c.store.overwrite("ade_drug_events", ade.ade_drug_events(events))
    return events


def ade_monthly(spark, root):
    """Monthly distinct agents (drug and all) and patients with allergy rows."""
    c = Context(spark, root)
    return ade.ade_monthly(c.ade_events, c.silver_allergy)


def ade_rate_monthly(spark, root):
    """Monthly adverse drug events per 100 observed members."""
    return Context(spark, root).ade_rates


def ade_patient_history(spark, root, as_of: str = ADE_AS_OF):
    """Per patient: first and last drug event, totals by severity, agents, days since last."""
    return ade.ade_patient_history(Context(spark, root).ade_events, as_of)


def ade_patient_month(spark, root):
    """Per patient and month: drug, all and per-severity event counts."""
    return ade.ade_patient_month(Context(spark, root).ade_events)


def ade_top_agents(spark, root, k: int = 100):
    """The k agents with the most drug events."""
    return ade.ade_top_agents(Context(spark, root).ade_events, k)


def ade_patient_top_agents(spark, root, k: int = 5):
    """Each patient's top k drug-event agents with rank."""
    return ade.ade_patient_top_agents(Context(spark, root).ade_events, k)


def ade_source_mix(spark, root):
    """Adverse event rows per month and source."""
    return ade.ade_source_mix(Context(spark, root).ade_events)


def ade_severity_mix(spark, root):
    """Adverse event rows per month and severity."""
    return ade.ade_severity_mix(Context(spark, root).ade_events)


def ade_summary(spark, root, as_of: str = ADE_AS_OF):
    """Patient drug-event history with the rates of its last month and its top agents."""
    c = Context(spark, root)
    return ade.ade_summary(ade.ade_patient_history(c.ade_events, as_of), c.ade_rates,
                           ade.ade_patient_top_agents(c.ade_events))


def adr_proxy(spark, root):
    """Silver allergy rows that look like drug reactions, before de-duplication."""
    return ade.adr_proxy(Context(spark, root).silver_allergy)


# -- medication errors ----------------------------------------------------------------------

def drug_allergy_conflicts(spark, root):
    """Medications whose text contains an allergen of the same patient."""
    c = Context(spark, root)
    return med_errors.drug_allergy_conflicts(c.meds, c.silver_allergy)


def cancelled_orders(spark, root):
    """Cancelled HL7 orders as procedure errors with patient, provider and time."""
    c = Context(spark, root)
    return med_errors.cancelled_orders(c.b, c.xwalk)


def contraindications(spark, root):
    """Medications a rule says conflict with a diagnosis the patient has."""
    c = Context(spark, root)
    return med_errors.contraindications(c.meds, c.landing.drug_rules, c.diagnoses)


def medical_errors(spark, root):
    """The three error rules in one error fact."""
    return Context(spark, root).errors


def medical_errors_dedup(spark, root):
    """The latest incident per error id."""
    return Context(spark, root).errors_dedup


def errors_with_encounter(spark, root, hours: int = 48):
    """Errors linked to every same-patient encounter whose padded window holds them."""
    return Context(spark, root).errors_linked(hours)


def errors_in_horizon(spark, root, start: str = "2008-01-01", as_of: str = ERRORS_AS_OF):
    """Errors with an incident between a start date and the report date."""
    return med_errors.errors_in_horizon(Context(spark, root).errors_dedup, start, as_of)


def errors_monthly(spark, root, hours: int = 48):
    """Linked errors per month."""
    return Context(spark, root).errors_monthly(hours)


def members_monthly(spark, root):
    """Distinct admitted patients per month."""
    return med_errors.members_monthly(Context(spark, root).encounters_unified)


def admissions_monthly(spark, root):
    """Distinct admitted encounters per month."""
    return med_errors.admissions_monthly(Context(spark, root).encounters_unified)


def errors_per_members(spark, root, hours: int = 48):
    """Errors per 1,000 admitted members per month."""
    c = Context(spark, root)
    return med_errors.errors_per_members(c.errors_monthly(hours), med_errors.members_monthly(c.encounters_unified))


def errors_per_encounters(spark, root, hours: int = 48):
    """Errors per 1,000 admitted encounters per month."""
    c = Context(spark, root)
    return med_errors.errors_per_encounters(c.errors_monthly(hours),
                                            med_errors.admissions_monthly(c.encounters_unified))


# -- immunization coverage ----------------------------------------------------------------------

def dim_vaccine(spark, root):
    """Vaccine group and name per vaccine code seen."""
    return immunization.dim_vaccine(Context(spark, root).immunizations)


def dim_date(spark, root):
    """Calendar from the first to the last dose date."""
    return immunization.dim_date(Context(spark, root).immunizations)


def dim_location(spark, root):
    """Distinct dose locations with a hash key."""
    return immunization.dim_location(Context(spark, root).immunizations)


def immunization_enriched(spark, root):
    """Dated doses with vaccine group and defaulted slice columns."""
    return Context(spark, root).enriched_doses


def coverage_month(spark, root):
    """Monthly share of vaccinated patients per slice who got each group, with doses."""
    return immunization.coverage_month(Context(spark, root).enriched_doses)


def coverage_to_date(spark, root):
    """Cumulative share per slice and group up to each month."""
    return immunization.coverage_to_date(Context(spark, root).enriched_doses)


def immunization_coverage(spark, root):
    """Monthly and to-date coverage ratios per group and slice, published anew by each run."""
    c = Context(spark, root)
    return c.store.overwrite("immunization_coverage", c.coverage)


# -- data quality ---------------------------------------------------------------------------

def dq_nulls_by_source(spark, root):
    """Silver allergy rows without an event date, per source."""
    return quality.dq_nulls_by_source(Context(spark, root).silver_allergy)


def dq_latest_rows(spark, root, n: int = 20):
    """The most recent HL7 allergy rows, ranked."""
    return quality.dq_latest_rows(Context(spark, root).silver_allergy, n)


def dq_key_uniqueness(spark, root):
    """Rows against distinct keys for the error fact and the ADE events."""
    c = Context(spark, root)
    return quality.dq_key_uniqueness({
        "medical_errors_dedup": (c.errors_dedup, ["error_id"]),
        "ade_events": (c.ade_events, ["mpi_id", F.to_date("event_dt"), "agent_norm"]),
    })


def dq_link_coverage(spark, root):
    """Errors linked and not linked to an encounter."""
    return quality.dq_link_coverage(Context(spark, root).errors_linked())


def dq_time_bounds(spark, root):
    """Earliest and latest incident of the error fact."""
    return quality.dq_time_bounds(Context(spark, root).errors_dedup)


def dq_unknown_counts(spark, root):
    """Placeholder counts per column of the linked error fact."""
    return quality.dq_unknown_counts(Context(spark, root).errors_linked())


def dq_ratio_profile(spark, root):
    """Coverage ratios below one and equal to one."""
    return quality.dq_ratio_profile(Context(spark, root).coverage)


def dq_ratio_violations(spark, root):
    """Coverage rows whose numerator exceeds the denominator."""
    return quality.dq_ratio_violations(Context(spark, root).coverage)


def dq_small_denominators(spark, root):
    """Coverage slices with one to three vaccinated patients."""
    return quality.dq_small_denominators(Context(spark, root).coverage)


def dq_crosswalk(spark, root):
    """Health checks of the facility crosswalk."""
    return quality.dq_crosswalk(silver.facility_crosswalk(Context(spark, root).b))


def dq_duplicate_rows(spark, root):
    """CSV medication records that occur more than once."""
    return quality.dq_duplicate_rows(Context(spark, root).b.csv("medications"))
