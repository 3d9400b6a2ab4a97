"""Jobs that publish tables: bronze loads, KPI family refreshes and streaming ingest.

Tables go to ``<shared folder>/tables/<landing id>/<table>/v=<n>`` (see
:class:`clinlake.sources.sinks.TableStore`); the shared folder is the session's
``spark.checkpoint.dir``. Each job returns its headline table read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.jobs import ADE_AS_OF, FOLLOWUP_AS_OF, Context
from clinlake.plans import ade, bronze_ccda, bronze_csv, followup, immunization, med_errors, readmission, silver
from clinlake.plans.bronze_hl7 import SEGMENT_TABLES, HL7Bronze, hl7_messages, hl7_patient_ids
from clinlake.plans.bundle import BuiltBronze, SharedBronze, lines_by_kind, temporary_copies
from clinlake.sources.sinks import TableStore, landing_store, replace_by_file
from clinlake.streaming import jobs as streaming


def _replace_files(store: TableStore, name: str, rows: DataFrame, files: DataFrame, key: str) -> DataFrame:
    current = store.read(name) if store.exists(name) else None
    return store.overwrite(name, replace_by_file(current, rows, files, key))


# -- bronze loads ---------------------------------------------------------------------------

def csv_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse every extract kind into its bronze table (reloaded files replace their rows)
    and publish the per-file load report."""
    ctx = Context(spark, root)
    store = landing_store(spark, root)
    with temporary_copies(spark):
        lines = lines_by_kind(ctx.landing.csv_lines)
        present = {r.kind for r in lines.select("kind").distinct().collect()}
        for kind in bronze_csv.CSV_COLUMNS:
            own = lines.where(F.col("kind") == kind)
            files = own.select("src_filename").distinct()
            if kind in present or not store.exists(f"csv_{kind}"):
                _replace_files(store, f"csv_{kind}", bronze_csv.parse_csv_table(own, kind), files, "src_filename")
        return store.overwrite("csv_load_report", bronze_csv.csv_load_report(lines))


def hl7_bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Raw bronze lines with message ids, then the eleven segment tables."""
    ctx = Context(spark, root)
    store = landing_store(spark, root)
    msgs = store.overwrite("hl7_messages", hl7_messages(ctx.landing.hl7_lines, keep_load_ts=True))
    bronze = store.overwrite("hl7_bronze_lines", msgs.select(
        "filename", "file_row_number", "segment_type", "line", "message_id", "load_ts"))
    h = HL7Bronze.__new__(HL7Bronze)
    h.messages = msgs.drop("load_ts")
    h.patient_ids = store.overwrite("hl7_patient_ids", hl7_patient_ids(h.messages))
    for name in SEGMENT_TABLES:
        store.overwrite(name, h.segment(name))
    return bronze


def ccda_batch_load(spark: SparkSession, root: str) -> DataFrame:
    """Validate and parse every delivery; domain tables hold each file's latest parsed delivery.

    The manifest gains one row per delivery not yet logged; it is written after the
    domain tables, so a failure in between is repaired by the next run.
    """
    ctx = Context(spark, root)
    store = landing_store(spark, root)
    parsed = store.overwrite("ccda_parsed", ctx.b.ccda_parsed)
    latest = bronze_ccda.latest_parsed(parsed)
    files = latest.select("file_name").distinct()
    for d in bronze_ccda.DOMAINS:
        _replace_files(store, f"ccda_{d}", bronze_ccda.domain_table(latest, d), files, "file_name")
    demo = bronze_ccda.ccda_demographics(latest)
    _replace_files(store, "ccda_demographics", demo, files.withColumnRenamed("file_name", "doc_id"), "doc_id")
    manifest = bronze_ccda.ccda_manifest(parsed)
    if store.exists("ccda_manifest"):
        old = store.read("ccda_manifest")
        manifest = old.unionByName(manifest.join(old.select("file_name", "load_ts"), ["file_name", "load_ts"],
                                                 "left_anti"))
    out = store.overwrite("ccda_manifest", manifest)
    store.overwrite("ccda_run_totals", out.groupBy("status").agg(F.count(F.lit(1)).alias("deliveries")))
    return out


# -- KPI families ------------------------------------------------------------------------------
# Families refreshed together share one context: what one has built, the later ones read.

def readmission_kpi_refresh(spark: SparkSession, root: str, ctx: Context | None = None) -> DataFrame:
    """Publish silver patients (merged), encounters, the readmission fact and dimension."""
    ctx = ctx or Context(spark, root)
    store = landing_store(spark, root)
    sp = ctx.publish_patients()
    store.upsert("patient_target", silver.reduce_patients(sp), ["patient_id"], "coalesce")
    enc = store.overwrite("silver_encounters", silver.silver_encounters(ctx.b))
    fact = store.overwrite("fact_readmission", readmission.fact_readmission(enc))
    store.overwrite("dim_patient_readmission", readmission.dim_patient_readmission(sp, fact))
    return fact


def followup_kpi_refresh(spark: SparkSession, root: str, hours: int = 168, ctx: Context | None = None) -> DataFrame:
    """Upsert crosswalks and publish the follow-up tables and monthly rates."""
    ctx = ctx or Context(spark, root)
    store = landing_store(spark, root)
    xwalk = ctx.publish_map("map_patient_id", ctx.xwalk, "mpi_id")
    store.upsert("map_provider_id", silver.provider_crosswalk(ctx.b), ["mpi_provider_id"])
    store.upsert("map_facility_id", silver.facility_crosswalk(ctx.b), ["mpi_facility_id"])
    store.upsert("map_payer_id", silver.payer_crosswalk(ctx.b), ["mpi_payer_id"])
    store.upsert("patient_dim", silver.patient_dim(ctx.b, xwalk), ["mpi_id"])
    enc = ctx.encounter_union = store.overwrite("encounter_union", silver.encounter_union(ctx.b, xwalk))
    notifs = store.overwrite("discharge_notifications", followup.discharge_notifications(ctx.b, xwalk))
    contacts = store.overwrite("post_discharge_contacts", followup.post_discharge_contacts(ctx.b, xwalk))
    fc = followup.first_contact(notifs, contacts)
    flags = store.overwrite("followup_flags", followup.followup_flags(fc, enc, hours))
    store.overwrite("followup_recent", followup.followup_recent(flags, FOLLOWUP_AS_OF))
    return store.overwrite("followup_monthly", followup.followup_monthly(flags, enc))


def ade_kpi_refresh(spark: SparkSession, root: str, ctx: Context | None = None) -> DataFrame:
    """Publish silver allergies and the adverse drug event tables."""
    ctx = ctx or Context(spark, root)
    store = landing_store(spark, root)
    sa = ctx.silver_allergy = store.write_clustered("silver_allergy", silver.silver_allergy(ctx.b, ctx.xwalk), ["mpi_id", "event_dt"])
    ev = store.overwrite("ade_events", ade.ade_events(sa))
    store.overwrite("ade_drug_events", ade.ade_drug_events(ev))
    rates = store.overwrite("ade_rate_monthly", ade.ade_rate_monthly(ade.ade_monthly(ev, sa)))
    store.overwrite("ade_patient_history", ade.ade_patient_history(ev, ADE_AS_OF))
    store.overwrite("ade_patient_month", ade.ade_patient_month(ev))
    store.overwrite("ade_top_agents", ade.ade_top_agents(ev))
    store.overwrite("ade_patient_top_agents", ade.ade_patient_top_agents(ev))
    store.overwrite("ade_source_mix", ade.ade_source_mix(ev))
    store.overwrite("ade_severity_mix", ade.ade_severity_mix(ev))
    return rates


def medication_error_kpi_refresh(spark: SparkSession, root: str, hours: int = 48, ctx: Context | None = None) -> DataFrame:
    """Publish the error fact, encounter links and monthly rates."""
    ctx = ctx or Context(spark, root)
    store = landing_store(spark, root)
    rules = store.overwrite("lkp_drug_contraindication", med_errors.contraindication_rules(ctx.landing.drug_rules))
    dac = med_errors.drug_allergy_conflicts(ctx.meds, ctx.silver_allergy)
    canc = med_errors.cancelled_orders(ctx.b, ctx.xwalk)
    contra = med_errors.contraindications(ctx.meds, rules, ctx.diagnoses)
    errors = store.overwrite("medical_errors", med_errors.medical_errors(dac, canc, contra))
    dedup = store.overwrite("medical_errors_dedup", med_errors.medical_errors_dedup(errors))
    encs = store.overwrite("encounters_unified", ctx.encounters_unified)
    linked = store.overwrite("errors_with_encounter", med_errors.errors_with_encounter(dedup, encs, hours))
    enriched = store.overwrite("errors_enriched", med_errors.errors_enriched(linked))
    monthly = store.overwrite("errors_monthly", med_errors.errors_monthly(enriched))
    members = store.overwrite("members_monthly", med_errors.members_monthly(encs))
    admissions = store.overwrite("admissions_monthly", med_errors.admissions_monthly(encs))
    store.overwrite("errors_per_members", med_errors.errors_per_members(monthly, members))
    return store.overwrite("errors_per_encounters", med_errors.errors_per_encounters(monthly, admissions))


def immunization_kpi_refresh(spark: SparkSession, root: str, ctx: Context | None = None) -> DataFrame:
    """Publish silver doses, dimensions and coverage tables."""
    ctx = ctx or Context(spark, root)
    store = landing_store(spark, root)
    imm = store.overwrite("immunization_union", silver.immunization_union(ctx.b))
    vac = store.overwrite("dim_vaccine", immunization.dim_vaccine(imm))
    store.overwrite("dim_date", immunization.dim_date(imm))
    store.overwrite("dim_location", immunization.dim_location(imm))
    enr = store.overwrite("immunization_enriched", immunization.immunization_enriched(imm, vac))
    cm = store.overwrite("coverage_month", immunization.coverage_month(enr))
    ctd = store.overwrite("coverage_to_date", immunization.coverage_to_date(enr))
    return store.overwrite("immunization_coverage", immunization.immunization_coverage(cm, ctd))


GOLD_FAMILIES = {
    "readmission": readmission_kpi_refresh, "followup": followup_kpi_refresh, "ade": ade_kpi_refresh,
    "medication_errors": medication_error_kpi_refresh, "immunization": immunization_kpi_refresh,
}


def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every KPI family; returns each family's headline table name and row count."""
    ctx = Context(spark, root)
    ctx.b = SharedBronze(ctx.landing)
    counts = []
    for family, job in GOLD_FAMILIES.items():
        counts.append(job(spark, root, ctx=ctx).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(family).alias("family"), F.col("rows").cast("long")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# -- the whole lake ---------------------------------------------------------------------------------

def full_lake_build(spark: SparkSession, root: str, followup_hours: int = 168, error_hours: int = 48) -> DataFrame:
    """Build every bronze, silver and gold table in one run; returns the catalogue ``(table_name, layer, row_count)``.

    Each table is built once, after those it is made from, and read back from storage by the later ones. A further
    run replaces all of them. Raw text is split and parsed once per feed.
    """
    store = TableStore(spark, f"{landing_store(spark, root).root}/lake")
    tables: dict[str, DataFrame] = {}
    catalogue = []

    def build(layer: str, name: str, rows: DataFrame) -> DataFrame:
        tables[name] = store.overwrite(name, rows)
        catalogue.append((name, layer, tables[name].count()))
        return tables[name]

    with temporary_copies(spark):
        ctx = Context(spark, root)
        b = ctx.b = BuiltBronze(ctx.landing, tables)
        for kind in bronze_csv.CSV_COLUMNS:
            build("bronze", f"csv_{kind}", b.csv(kind))
        build("bronze", "hl7_messages", b.hl7.messages.drop("segment_part"))
        for name in SEGMENT_TABLES:
            build("bronze", name, b.hl7_segment(name))
        build("bronze", "ccda_manifest", bronze_ccda.ccda_manifest(b.ccda_parsed))
        build("bronze", "ccda_demographics", b.ccda_demographics)
        for domain in bronze_ccda.DOMAINS:
            build("bronze", f"ccda_{domain}", b.ccda_domain(domain))

        # What the context would compute for a job is taken from the tables as they are built.
        ctx.xwalk = build("silver", "patient_crosswalk", silver.patient_crosswalk(b))
        build("silver", "provider_crosswalk", silver.provider_crosswalk(b))
        build("silver", "facility_crosswalk", silver.facility_crosswalk(b))
        build("silver", "payer_crosswalk", silver.payer_crosswalk(b))
        patients = build("silver", "silver_patient", silver.silver_patient(b))
        ctx.silver_encounters = build("silver", "silver_encounters", silver.silver_encounters(b))
        ctx.encounter_union = build("silver", "encounter_union", silver.encounter_union(b, ctx.xwalk))
        ctx.silver_allergy = build("silver", "silver_allergy", silver.silver_allergy(b, ctx.xwalk))
        build("silver", "allergen_code_normalization", silver.allergen_code_normalization(b, ctx.landing.allergen_codes))
        doses = build("silver", "immunization_union", silver.immunization_union(b))
        ctx.notifications = build("silver", "discharge_notifications", followup.discharge_notifications(b, ctx.xwalk))
        ctx.contacts = build("silver", "post_discharge_contacts", followup.post_discharge_contacts(b, ctx.xwalk))

        fact = build("gold", "fact_readmission", readmission.fact_readmission(ctx.silver_encounters))
        build("gold", "dim_patient_readmission", readmission.dim_patient_readmission(patients, fact))
        flags = build("gold", "followup_flags", ctx.followup_flags(followup_hours))
        build("gold", "followup_monthly", followup.followup_monthly(flags, ctx.encounter_union))
        events = build("gold", "ade_events", ade.ade_events(ctx.silver_allergy))
        build("gold", "ade_rate_monthly", ade.ade_rate_monthly(ade.ade_monthly(events, ctx.silver_allergy)))
        build("gold", "ade_patient_history", ade.ade_patient_history(events, ADE_AS_OF))
        ctx.errors_dedup = build("gold", "medical_errors_dedup", med_errors.medical_errors_dedup(ctx.errors))
        monthly = build("gold", "errors_monthly", med_errors.errors_monthly(med_errors.errors_enriched(ctx.errors_linked(error_hours))))
        encounters = ctx.encounters_unified
        build("gold", "errors_per_members", med_errors.errors_per_members(monthly, med_errors.members_monthly(encounters)))
        build("gold", "errors_per_encounters", med_errors.errors_per_encounters(monthly, med_errors.admissions_monthly(encounters)))
        vaccines = build("gold", "dim_vaccine", immunization.dim_vaccine(doses))
        build("gold", "dim_date", immunization.dim_date(doses))
        build("gold", "dim_location", immunization.dim_location(doses))
        given = immunization.immunization_enriched(doses, vaccines)
        build("gold", "immunization_coverage", immunization.immunization_coverage(immunization.coverage_month(given), immunization.coverage_to_date(given)))
    return store.overwrite("catalogue", spark.createDataFrame(catalogue, "table_name string, layer string, row_count bigint"))


# -- streaming ------------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    base = landing_store(spark, root).root
    return f"{base}/stream/{name}/data", f"{base}/stream/{name}/checkpoint"


def hl7_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream newly landed HL7 lines into bronze; resumable from its checkpoint."""
    target, ckpt = _stream_dirs(spark, root, "hl7_raw")
    return streaming.stream_hl7_files(spark, f"{root.rstrip('/')}/hl7_lines.parquet", target, ckpt)


def ccda_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream newly landed C-CDA deliveries into bronze unchanged."""
    target, ckpt = _stream_dirs(spark, root, "ccda_bronze")
    return streaming.stream_ccda_files(spark, f"{root.rstrip('/')}/ccda_docs.parquet", target, ckpt)


def _ccda_domains(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    target, ckpt = _stream_dirs(spark, root, "ccda_domains")
    return streaming.stream_ccda_domains(spark, f"{root.rstrip('/')}/ccda_docs.parquet", target, ckpt)


def ccda_silver_stream(spark: SparkSession, root: str) -> DataFrame:
    """Parse newly landed C-CDA deliveries into the domain tables; returns the manifest of all deliveries."""
    return _ccda_domains(spark, root)[1]


def ccda_domain_stream(spark: SparkSession, root: str) -> DataFrame:
    """Parse newly landed C-CDA deliveries; returns the entries of all domain tables, each file's latest delivery only."""
    return _ccda_domains(spark, root)[0]


def followup_event_stream(spark: SparkSession, root: str) -> DataFrame:
    """Take in what is new in the three feeds and publish the follow-up event tables; returns their events.

    Events carry the master id that their patient has by now, see :func:`clinlake.streaming.jobs.stream_followup_events`.
    """
    store = landing_store(spark, root)
    tables = streaming.stream_followup_events(spark, root.rstrip("/"), f"{store.root}/stream/followup_events")
    out = None
    for name, time, kind in (("encounter_union", "admit_ts", "encounter_class"), ("discharge_notifications", "notif_ts", "notif_type"),
                             ("post_discharge_contacts", "contact_ts", "contact_type")):
        rows = store.overwrite(f"live_{name}", tables[name]).select(
            F.lit(name).alias("event_table"), "mpi_id", "encounter_id", F.col(time).alias("event_ts"), F.col(kind).alias("event_type"), "source_system")
        out = rows if out is None else out.unionByName(rows)
    return out
