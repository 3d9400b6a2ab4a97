"""Silver: identity crosswalks and conformed patients, encounters, allergies, doses.

Crosswalks are aggregations on a match key (partial aggregation runs map-side, so a
key holding a large share of records costs one row per task in the shuffle). Facts
are linked to master ids by equi-joins on the source id; adaptive execution picks a
broadcast when the crosswalk is small at runtime and splits skewed partitions
otherwise. Nothing here is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import blank_to_null, md5_of, nvl_unknown, source_fallback_id
from clinlake.functions.times import csv_wall, iso_instant, utc_instant, utc_wall
from clinlake.operators.dedup import nulls_last, pick_one
from clinlake.plans.bundle import Bronze

SOURCE_ORDER = ["CSV", "HL7", "CCDA"]


def _priority(source: Column) -> Column:
    return (F.when(source == "CSV", 1).when(source == "HL7", 2).when(source == "CCDA", 3).otherwise(9))


def _ts_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def conform_columns(df: DataFrame, wanted: dict[str, str]) -> DataFrame:
    """Project ``wanted`` columns (name to type); a column the input lacks becomes a typed NULL.

    Lets one conformance step read extracts whose optional columns vary by source.
    """
    present = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(present[n.lower()]).cast(t) if n.lower() in present else F.lit(None).cast(t)).alias(n)
                       for n, t in wanted.items()])


# -- patient crosswalk -------------------------------------------------------------

def people_of(b: Bronze, source: str, *more: str) -> DataFrame:
    """Person records of one feed, with ``more`` of its columns, such as the file's name."""
    if source == "CSV":
        return b.csv("patients").select(
            F.lit("CSV").alias("source"), blank_to_null(F.col("id")).alias("id"), F.col("first").alias("first_name"),
            F.col("last").alias("last_name"), F.to_date(csv_wall(F.col("birthdate"))).alias("dob"),
            F.col("gender").alias("sex"), "city", "state", *more)
    if source == "HL7":
        return b.hl7_segment("hl7_pid").select(
            F.lit("HL7").alias("source"), blank_to_null(F.col("patient_id")).alias("id"), "first_name", "last_name",
            F.col("dob_date").alias("dob"), "sex", "city", "state", *more)
    demo = b.ccda_demographics.alias("d").join(
        b.ccda_identifiers.alias("i"),
        (F.col("d.doc_id") == F.col("i.file_name")) & (F.col("d.load_ts") == F.col("i.load_ts")))
    return demo.select(
        F.lit("CCDA").alias("source"), blank_to_null(F.col("i.patient_id")).alias("id"),
        F.col("d.given_name").alias("first_name"), F.col("d.family_name").alias("last_name"),
        F.col("d.date_of_birth").alias("dob"), F.col("d.gender_code").alias("sex"),
        F.col("d.city").alias("city"), F.col("d.state").alias("state"), *more)


def patient_records(b: Bronze) -> DataFrame:
    """Person records of all three feeds in one shape."""
    return people_of(b, "CSV").unionByName(people_of(b, "HL7")).unionByName(people_of(b, "CCDA"))


# Reference SQL (DuckDB) for the patient crosswalk over a view ``patient_records``
# (source, id, first_name, last_name, dob, sex, city, state).
PATIENT_CROSSWALK_SQL = """
WITH k AS (
  SELECT *,
    CASE WHEN nullif(trim(first_name), '') IS NOT NULL AND nullif(trim(last_name), '') IS NOT NULL
              AND dob IS NOT NULL AND nullif(trim(sex), '') IS NOT NULL
         THEN concat_ws('|', 'K', upper(trim(first_name)), upper(trim(last_name)), CAST(dob AS VARCHAR), upper(trim(sex)))
         ELSE concat_ws('|', 'I', source, coalesce(id, '')) END AS key,
    CASE source WHEN 'CSV' THEN 1 WHEN 'HL7' THEN 2 WHEN 'CCDA' THEN 3 ELSE 9 END AS prio
  FROM patient_records),
b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY prio, id NULLS FIRST, trim(first_name) NULLS FIRST,
                                 trim(last_name) NULLS FIRST, dob NULLS FIRST, trim(sex) NULLS FIRST,
                                 city NULLS FIRST, state NULLS FIRST) AS rn
    FROM k) WHERE rn = 1),
g AS (
  SELECT key, min(id) FILTER (WHERE source = 'HL7') AS hl7_patient_id,
         min(id) FILTER (WHERE source = 'CSV') AS csv_patient_id,
         min(id) FILTER (WHERE source = 'CCDA') AS ccda_patient_id,
         concat_ws('>', CASE WHEN bool_or(source = 'CSV') THEN 'CSV' END, CASE WHEN bool_or(source = 'HL7') THEN 'HL7' END,
                   CASE WHEN bool_or(source = 'CCDA') THEN 'CCDA' END) AS source_priority
  FROM k GROUP BY key)
SELECT md5(g.key) AS mpi_id, hl7_patient_id, csv_patient_id, ccda_patient_id, trim(b.first_name) AS first_name,
       trim(b.last_name) AS last_name, b.dob, trim(b.sex) AS sex, b.city, b.state, source_priority
FROM g JOIN b USING (key)
"""


def patient_crosswalk(b: Bronze) -> DataFrame:
    """Master patient index: exact match on upper-cased name, birth date and sex.

    Records missing any key part stay separate, one master row per (source, id).
    """
    return link_people(patient_records(b))


def link_people(r: DataFrame) -> DataFrame:
    """The crosswalk of person records; repeated records change nothing."""
    kf, kl, ks = (F.upper(F.trim(F.col(c))) for c in ("first_name", "last_name", "sex"))
    complete = (blank_to_null(kf).isNotNull() & blank_to_null(kl).isNotNull() & F.col("dob").isNotNull()
                & blank_to_null(ks).isNotNull())
    key = F.when(complete, F.concat_ws("|", F.lit("K"), kf, kl, F.col("dob").cast("string"), ks)).otherwise(
        F.concat_ws("|", F.lit("I"), F.col("source"), F.coalesce(F.col("id"), F.lit(""))))
    keyed = r.withColumn("_key", key).withColumn("_prio", _priority(F.col("source")))
    best = F.min(F.struct("_prio", "id", F.trim("first_name").alias("first_name"),
                          F.trim("last_name").alias("last_name"), "dob", F.trim("sex").alias("sex"),
                          "city", "state"))
    has = lambda s: F.max(F.when(F.col("source") == s, 1)).isNotNull()
    agg = keyed.groupBy("_key").agg(
        F.min(F.when(F.col("source") == "HL7", F.col("id"))).alias("hl7_patient_id"),
        F.min(F.when(F.col("source") == "CSV", F.col("id"))).alias("csv_patient_id"),
        F.min(F.when(F.col("source") == "CCDA", F.col("id"))).alias("ccda_patient_id"),
        best.alias("_b"), *[has(s).alias(f"_has_{s}") for s in SOURCE_ORDER])
    order = F.concat_ws(">", *[F.when(F.col(f"_has_{s}"), F.lit(s)) for s in SOURCE_ORDER])
    return agg.select(
        F.md5(F.col("_key")).alias("mpi_id"), "hl7_patient_id", "csv_patient_id", "ccda_patient_id",
        F.col("_b.first_name").alias("first_name"), F.col("_b.last_name").alias("last_name"),
        F.col("_b.dob").alias("dob"), F.col("_b.sex").alias("sex"), F.col("_b.city").alias("city"),
        F.col("_b.state").alias("state"), order.alias("source_priority"))


def resolve_master_id(df: DataFrame, xwalk: DataFrame, id_col: str, source: str,
                      fallback_prefix: str | None, out: str = "mpi_id") -> DataFrame:
    """Add ``out``: the master id of the row's source id, else the per-source fallback.

    One id may be on file under several names, and so under several master ids; the smallest
    stands for all, so rows never multiply.
    """
    xcol = {"HL7": "hl7_patient_id", "CSV": "csv_patient_id", "CCDA": "ccda_patient_id"}[source]
    m = xwalk.select(F.col(xcol).alias("_xid"), F.col("mpi_id").alias("_mpi")).filter(F.col("_xid").isNotNull())
    m = m.groupBy("_xid").agg(F.min("_mpi").alias("_mpi"))
    joined = df.join(m, df[id_col] == m["_xid"], "left")
    return joined.withColumn(out, source_fallback_id(F.col("_mpi"), F.col(id_col), fallback_prefix)).drop(
        "_xid", "_mpi")


def with_own_id(source: str, raw_id: Column, prefix: str | None = None) -> list[Column]:
    """A record's source and person, and the id that stands for the person while it is linked to no master id."""
    return [F.lit(source).alias("source_system"), raw_id.alias("person_id"),
            source_fallback_id(F.lit(None), raw_id, prefix).alias("own_id")]


def on_master_ids(records: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Records of any feeds (see :func:`with_own_id`) with ``mpi_id`` in place of their source's ids.

    As in :func:`resolve_master_id`, the smallest of an id's master ids stands for all.
    """
    ids = [F.struct(F.lit(s).alias("_source"), F.col(f"{s.lower()}_patient_id").alias("_id")) for s in SOURCE_ORDER]
    links = xwalk.select(F.col("mpi_id").alias("_mpi"), F.inline(F.array(*ids))).filter(F.col("_id").isNotNull())
    links = links.groupBy("_source", "_id").agg(F.min("_mpi").alias("_mpi"))
    linked = records.join(links, (F.col("source_system") == F.col("_source")) & (F.col("person_id") == F.col("_id")), "left")
    return linked.withColumn("mpi_id", F.coalesce("_mpi", "own_id")).drop("_source", "_id", "_mpi", "person_id", "own_id")


def patient_dim(b: Bronze, xwalk: DataFrame | None = None) -> DataFrame:
    """Master patients with demographics from their first CSV record when linked to one."""
    xwalk = xwalk if xwalk is not None else patient_crosswalk(b)
    first_csv = (first_by_position(b.csv("patients"), "id")
                 .select(F.col("id").alias("_cid"), F.col("first").alias("_first"), F.col("last").alias("_last"),
                         F.to_date(csv_wall(F.col("birthdate"))).alias("_dob"), F.col("gender").alias("_sex"),
                         F.col("city").alias("_city"), F.col("state").alias("_state")))
    j = xwalk.join(first_csv, xwalk["csv_patient_id"] == first_csv["_cid"], "left")
    linked = F.col("csv_patient_id").isNotNull() & F.col("_cid").isNotNull()
    pick = lambda a, c: F.when(linked, F.col(a)).otherwise(F.col(c))
    return j.select("mpi_id", "hl7_patient_id", "csv_patient_id", pick("_first", "first_name").alias("first_name"),
                    pick("_last", "last_name").alias("last_name"), pick("_dob", "dob").alias("dob"),
                    pick("_sex", "sex").alias("sex"), pick("_city", "city").alias("city"),
                    pick("_state", "state").alias("state"))


# -- provider, facility and payer crosswalks ----------------------------------------------

def _source_crosswalk(records: DataFrame, prefix: str, id_name: str) -> DataFrame:
    """Group (source, id, key, ...) records on key; id per source is the greatest."""
    return records.groupBy("_key").agg(
        F.max(F.when(F.col("source") == "HL7", F.col("id"))).alias(f"hl7_{id_name}"),
        F.max(F.when(F.col("source") == "CSV", F.col("id"))).alias(f"csv_{id_name}"))


def _label(hl7_col: str, csv_col: str) -> Column:
    h, c = F.col(hl7_col).isNotNull(), F.col(csv_col).isNotNull()
    return F.when(h & c, "CSV>HL7").when(c, "CSV").when(h, "HL7")


def provider_crosswalk(b: Bronze) -> DataFrame:
    pv1 = b.hl7_segment("hl7_pv1")
    doctors = ["attending", "referring", "consulting", "admitting"]
    first_doc = F.coalesce(*[F.when(blank_to_null(F.col(f"{d}_id")).isNotNull(),
                                    F.struct(F.col(f"{d}_id").alias("id"), F.col(f"{d}_first_name").alias("first"),
                                             F.col(f"{d}_last_name").alias("last"))) for d in doctors])
    hl7 = pv1.select(first_doc.alias("_d"), blank_to_null(F.col("loc_facility")).alias("org")).filter(
        F.col("_d").isNotNull()).select(
        F.lit("HL7").alias("source"), blank_to_null(F.col("_d.id")).alias("id"),
        blank_to_null(F.upper(F.trim(F.concat_ws(" ", F.trim("_d.first"), F.trim("_d.last"))))).alias("_name"),
        "org", F.concat_ws(", ", F.trim("_d.last"), F.trim("_d.first")).alias("_display"))
    csv = b.csv("providers").select(
        F.lit("CSV").alias("source"), blank_to_null(F.col("id")).alias("id"),
        blank_to_null(F.upper(F.trim(F.col("name")))).alias("_name"),
        blank_to_null(F.col("organization")).alias("org"), F.trim(F.col("name")).alias("_display"))
    rec = hl7.unionByName(csv).filter(F.col("_name").isNotNull())
    rec = rec.withColumn("_key", F.concat_ws("|", F.col("_name"), F.coalesce(F.col("org"), F.lit(""))))
    agg = rec.groupBy("_key").agg(
        F.max(F.when(F.col("source") == "HL7", F.col("id"))).alias("hl7_provider_id"),
        F.max(F.when(F.col("source") == "CSV", F.col("id"))).alias("csv_provider_id"),
        F.max(F.when(F.col("source") == "CSV", F.col("_display"))).alias("_csv_name"),
        F.max_by(F.when(F.col("source") == "HL7", F.col("_display")),
                 F.when(F.col("source") == "HL7", F.struct(F.col("id"), F.col("_display")))).alias("_hl7_name"),
        F.first("org", ignorenulls=True).alias("organization_id"))
    provider_key = F.md5(F.col("_key"))
    return agg.select(
        F.md5(F.concat(F.lit("PROV:"), provider_key)).alias("mpi_provider_id"), "hl7_provider_id",
        "csv_provider_id", F.coalesce(F.col("_csv_name"), F.col("_hl7_name")).alias("provider_name"),
        "organization_id", _label("hl7_provider_id", "csv_provider_id").alias("source_priority"))


def facility_crosswalk(b: Bronze) -> DataFrame:
    hl7 = b.hl7_segment("hl7_pv1").select(
        F.lit("HL7").alias("source"), blank_to_null(F.col("loc_facility")).alias("id"),
        blank_to_null(F.col("loc_facility")).alias("name"), F.lit(None).cast("string").alias("city"),
        F.lit(None).cast("string").alias("state"))
    csv = b.csv("organizations").select(
        F.lit("CSV").alias("source"), blank_to_null(F.col("id")).alias("id"), blank_to_null(F.col("name")).alias("name"),
        blank_to_null(F.col("city")).alias("city"), blank_to_null(F.col("state")).alias("state"))
    rec = hl7.unionByName(csv).withColumn("_key", F.upper(F.trim(F.col("name")))).filter(F.col("_key").isNotNull())
    agg = rec.groupBy("_key").agg(
        F.max(F.when(F.col("source") == "HL7", F.col("id"))).alias("hl7_facility_id"),
        F.max(F.when(F.col("source") == "CSV", F.col("id"))).alias("csv_facility_id"),
        F.max(F.when(F.col("source") == "CSV", F.col("city"))).alias("city"),
        F.max(F.when(F.col("source") == "CSV", F.col("state"))).alias("state"))
    return agg.select(
        F.md5(F.concat(F.lit("FAC:"), F.col("_key"))).alias("mpi_facility_id"), "hl7_facility_id", "csv_facility_id",
        F.col("_key").alias("facility_name"), "city", "state",
        _label("hl7_facility_id", "csv_facility_id").alias("source_priority"))


def payer_crosswalk(b: Bronze) -> DataFrame:
    in1 = b.hl7_segment("hl7_in1")
    hl7 = in1.select(F.lit("HL7").alias("source"), blank_to_null(F.col("company_id_code")).alias("id"),
                     F.coalesce(blank_to_null(F.col("plan_id_desc")), blank_to_null(F.col("company_name"))).alias("name"))
    csv = b.csv("payers").select(F.lit("CSV").alias("source"), blank_to_null(F.col("id")).alias("id"),
                                 blank_to_null(F.col("name")).alias("name"))
    rec = hl7.unionByName(csv).withColumn("_key", F.upper(F.trim(F.col("name")))).filter(
        blank_to_null(F.col("_key")).isNotNull())
    agg = rec.groupBy("_key").agg(
        F.max(F.when(F.col("source") == "HL7", F.col("id"))).alias("hl7_payer_id"),
        F.max(F.when(F.col("source") == "CSV", F.col("id"))).alias("csv_payer_id"))
    return agg.select(F.md5(F.concat(F.lit("PAY:"), F.col("_key"))).alias("mpi_payer_id"), "hl7_payer_id",
                      "csv_payer_id", F.col("_key").alias("payer_name"),
                      _label("hl7_payer_id", "csv_payer_id").alias("source_priority"))


# -- silver patients ------------------------------------------------------------------

SILVER_PATIENT_TEXT = ["first_name", "last_name", "middle", "prefix", "suffix", "maiden", "gender",
                       "marital_status", "ethnicity", "ssn", "drivers_license", "passport", "birthplace",
                       "address", "city", "state", "zip", "county", "fips"]
SILVER_PATIENT_COLUMNS = ["patient_id", "first_name", "last_name", "middle", "prefix", "suffix", "maiden",
                          "birth_date", "death_date", "gender", "marital_status", "ethnicity", "ssn",
                          "drivers_license", "passport", "birthplace", "address", "city", "state", "zip", "county",
                          "fips", "lat", "lon", "healthcare_expenses", "healthcare_coverage", "income",
                          "source_system", "record_source_id"]
_NUMERIC = {"lat": "decimal(9,6)", "lon": "decimal(9,6)", "healthcare_expenses": "decimal(18,2)",
            "healthcare_coverage": "decimal(9,4)", "income": "decimal(18,2)"}


def _silver_patient_shape(df: DataFrame, mapping: dict[str, Column], source: str, record_id: Column) -> DataFrame:
    cols = []
    for c in SILVER_PATIENT_COLUMNS:
        if c == "source_system":
            cols.append(F.lit(source).alias(c))
        elif c == "record_source_id":
            cols.append(record_id.alias(c))
        elif c in ("birth_date", "death_date"):
            cols.append(mapping.get(c, F.lit(None)).cast("timestamp_ntz").alias(c))
        elif c in _NUMERIC:
            cols.append(mapping.get(c, F.lit(None)).cast(_NUMERIC[c]).alias(c))
        else:
            cols.append(nvl_unknown(mapping.get(c, F.lit(None).cast("string"))).alias(c))
    return df.select(*cols)


def _number(c: Column, dtype: str) -> Column:
    return F.trim(c).try_cast(dtype)


def silver_patient(b: Bronze) -> DataFrame:
    """Patients of the three feeds in one 29-column layout; repeats stay."""
    p = b.csv("patients")
    cov = _number(F.col("healthcare_coverage"), "decimal(38,10)")
    csv_map = {
        "patient_id": F.col("id"), "first_name": F.col("first"), "last_name": F.col("last"),
        "prefix": F.col("prefix"), "suffix": F.col("suffix"), "maiden": F.col("maiden"),
        "birth_date": csv_wall(F.col("birthdate")), "death_date": csv_wall(F.col("deathdate")),
        "gender": F.col("gender"), "marital_status": F.col("marital"), "ethnicity": F.col("ethnicity"),
        "ssn": F.col("ssn"), "drivers_license": F.col("drivers"), "passport": F.col("passport"),
        "birthplace": F.col("birthplace"), "address": F.col("address"), "city": F.col("city"),
        "state": F.col("state"), "zip": F.col("zip"), "county": F.col("county"), "fips": F.col("fips"),
        "lat": _number(F.col("lat"), "decimal(9,6)"), "lon": _number(F.col("lon"), "decimal(9,6)"),
        "healthcare_expenses": _number(F.col("healthcare_expenses"), "decimal(18,2)"),
        "healthcare_coverage": F.when(cov > 1, cov / 100).otherwise(cov).try_cast("decimal(9,4)"),
        "income": _number(F.col("income"), "decimal(18,2)"),
    }
    csv = _silver_patient_shape(p, csv_map, "CSV",
                                F.concat_ws(":", F.col("src_filename"), F.col("src_row_number").cast("string")))
    pid = b.hl7_segment("hl7_pid")
    hl7_map = {"patient_id": F.col("patient_id"), "first_name": F.col("first_name"),
               "last_name": F.col("last_name"), "middle": F.col("middle_name"), "birth_date": F.col("dob_ts_ntz"),
               "gender": F.col("sex"), "address": F.concat(F.col("street_1"), F.col("street_2")),
               "city": F.col("city"), "state": F.col("state"), "zip": F.col("postal_code")}
    hl7 = _silver_patient_shape(pid, hl7_map, "HL7",
                                F.concat_ws(":", F.col("filename"), F.col("file_row_number").cast("string")))
    demo = b.ccda_demographics.alias("d").join(
        b.ccda_identifiers.alias("i"),
        (F.col("d.doc_id") == F.col("i.file_name")) & (F.col("d.load_ts") == F.col("i.load_ts")))
    ccda_map = {"patient_id": F.col("i.patient_id"), "first_name": F.col("d.given_name"),
                "last_name": F.col("d.family_name"), "birth_date": F.col("d.date_of_birth"),
                "gender": F.col("d.gender_code"), "ethnicity": F.col("d.ethnicity_code"),
                "address": F.col("d.street_address_line"), "city": F.col("d.city"), "state": F.col("d.state"),
                "zip": F.col("d.postal_code")}
    ccda = _silver_patient_shape(demo, ccda_map, "CCDA", F.col("d.doc_id"))
    return csv.unionByName(hl7).unionByName(ccda)


def first_by_position(df: DataFrame, key: str) -> DataFrame:
    """The first row of each ``key`` by (src_filename, src_row_number)."""
    return pick_one(df, [key], [F.col("src_filename"), F.col("src_row_number")])


def reduce_patients(silver: DataFrame) -> DataFrame:
    """One row per patient id: CSV before HL7 before CCDA, then the latest file and row."""
    rid = F.col("record_source_id")
    row_no = F.regexp_extract(rid, r":(\d+)$", 1).try_cast("long")
    fname = F.when(row_no.isNotNull(), F.regexp_replace(rid, r":\d+$", "")).otherwise(rid)
    return pick_one(silver, ["patient_id"], [-_priority(F.col("source_system")), fname, row_no], largest=True)


def merge_patients(target: DataFrame | None, silver: DataFrame, now: Column | None = None) -> DataFrame:
    """Upsert the reduced silver patients into ``target`` (placeholders never overwrite values)."""
    from clinlake.sources.sinks import upsert

    return upsert(target, reduce_patients(silver), ["patient_id"], policy="coalesce", now=now)


# -- encounters -----------------------------------------------------------------------

# Reference SQL (DuckDB) for silver encounters over views ``csv_encounters``, ``hl7_pv1``
# (with ``patient_id_list``) and ``ccda_encounters``, parsing times independently.
SILVER_ENCOUNTERS_SQL = r"""
WITH csv AS (
  SELECT *, trim(start) AS s, trim(stop) AS e FROM csv_encounters),
iso AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '(\d{8}|\d{12}|\d{14})') THEN try_strptime(rpad(s, 14, '0'), '%Y%m%d%H%M%S')
         WHEN regexp_full_match(s, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?')
         THEN TRY_CAST(regexp_replace(s, '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) END AS admit_ts,
    CASE WHEN regexp_full_match(e, '(\d{8}|\d{12}|\d{14})') THEN try_strptime(rpad(e, 14, '0'), '%Y%m%d%H%M%S')
         WHEN regexp_full_match(e, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:?\d{2})?')
         THEN TRY_CAST(regexp_replace(e, '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) END AS discharge_ts
  FROM csv)
SELECT id AS encounter_id, patient AS patient_id, admit_ts, discharge_ts,
       upper(trim(encounterclass)) AS encounter_class, CAST(NULL AS VARCHAR) AS preadmit_number,
       CAST(NULL AS VARCHAR) AS facility_id, 'CSV' AS source_system
FROM iso
UNION ALL
SELECT visit_number, patient_id_list,
       CASE WHEN regexp_full_match(admit_dt_raw, '\d{14}([+-]\d{4})?') THEN try_strptime(left(admit_dt_raw, 14), '%Y%m%d%H%M%S')
            WHEN regexp_full_match(admit_dt_raw, '\d{8}') THEN try_strptime(admit_dt_raw, '%Y%m%d') END,
       CASE WHEN regexp_full_match(discharge_dt_raw, '\d{14}([+-]\d{4})?') THEN try_strptime(left(discharge_dt_raw, 14), '%Y%m%d%H%M%S')
            WHEN regexp_full_match(discharge_dt_raw, '\d{8}') THEN try_strptime(discharge_dt_raw, '%Y%m%d') END,
       upper(trim(patient_class)), nullif(trim(preadmit_number), ''), nullif(trim(loc_facility), ''), 'HL7'
FROM hl7_pv1
UNION ALL
SELECT md5(coalesce(document_id, '') || '|' || coalesce(strftime(start_iso, '%Y-%m-%d %H:%M:%S'), '')), patient_id,
       start_iso, stop_iso, 'OUTPATIENT', CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), 'CCDA'
FROM ccda_encounters
"""


def silver_encounters(b: Bronze) -> DataFrame:
    """Wall-clock encounters of the three feeds with upper-cased class; repeats stay."""
    e = b.csv("encounters")
    csv = e.select(F.col("id").alias("encounter_id"), F.col("patient").alias("patient_id"),
                   csv_wall(F.col("start")).alias("admit_ts"), csv_wall(F.col("stop")).alias("discharge_ts"),
                   F.upper(F.trim(F.col("encounterclass"))).alias("encounter_class"),
                   F.lit(None).cast("string").alias("preadmit_number"), F.lit(None).cast("string").alias("facility_id"),
                   F.lit("CSV").alias("source_system"))
    from clinlake.functions.times import hl7_wall
    pv1 = b.hl7_segment("hl7_pv1", "patient_id_list")
    hl7 = pv1.select(F.col("visit_number").alias("encounter_id"), F.col("patient_id_list").alias("patient_id"),
                     hl7_wall(F.col("admit_dt_raw")).alias("admit_ts"),
                     hl7_wall(F.col("discharge_dt_raw")).alias("discharge_ts"),
                     F.upper(F.trim(F.col("patient_class"))).alias("encounter_class"),
                     blank_to_null(F.col("preadmit_number")).alias("preadmit_number"),
                     blank_to_null(F.col("loc_facility")).alias("facility_id"), F.lit("HL7").alias("source_system"))
    c = b.ccda_domain("encounters")
    ccda = c.select(md5_of(F.col("document_id"), _ts_text(F.col("start_iso")), sep="|").alias("encounter_id"),
                    "patient_id", F.col("start_iso").alias("admit_ts"), F.col("stop_iso").alias("discharge_ts"),
                    F.lit("OUTPATIENT").alias("encounter_class"), F.lit(None).cast("string").alias("preadmit_number"),
                    F.lit(None).cast("string").alias("facility_id"), F.lit("CCDA").alias("source_system"))
    return csv.unionByName(hl7).unionByName(ccda)


def _code_at_start(code: Column, start: Column) -> Column:
    return F.when(start.isNotNull(), F.concat(F.coalesce(code, F.lit("")), F.lit(":"), _ts_text(start)))


ENCOUNTER_UNION_COLUMNS = ["mpi_id", "encounter_id", "source_system", "encounter_class", "admit_ts", "discharge_ts",
                           "facility_id", "provider_id", "payer_id"]


def encounters_of(b: Bronze, source: str, *more: str) -> DataFrame:
    """Encounters of one feed as instants, under the feed's own person ids, with ``more`` of its columns."""
    none = F.lit(None).cast("string")
    if source == "CSV":
        return b.csv("encounters").select(
            *with_own_id("CSV", F.col("patient")), F.col("id").alias("encounter_id"),
            F.col("encounterclass").alias("encounter_class"), iso_instant(F.col("start")).alias("admit_ts"),
            iso_instant(F.col("stop")).alias("discharge_ts"), F.col("organization").alias("facility_id"),
            F.col("provider").alias("provider_id"), F.col("payer").alias("payer_id"), *more)
    if source == "HL7":
        return b.hl7_segment("hl7_pv1").select(
            *with_own_id("HL7", F.col("patient_id"), "MPI-HL7-"), F.col("visit_number").alias("encounter_id"),
            F.col("patient_class").alias("encounter_class"), F.col("admit_dt_tz").alias("admit_ts"),
            F.col("discharge_dt_tz").alias("discharge_ts"), F.col("loc_facility").alias("facility_id"),
            F.col("attending_id").alias("provider_id"), none.alias("payer_id"), *more)
    return b.ccda_domain("encounters").select(
        *with_own_id("CCDA", F.col("patient_id")), _code_at_start(F.col("code"), F.col("start_iso")).alias("encounter_id"),
        none.alias("encounter_class"), utc_instant(F.col("start_iso")).alias("admit_ts"),
        utc_instant(F.col("stop_iso")).alias("discharge_ts"), none.alias("facility_id"), none.alias("provider_id"),
        none.alias("payer_id"), *more)


def encounter_union(b: Bronze, xwalk: DataFrame | None = None) -> DataFrame:
    """Encounters on master patient ids as instants, with source facility, provider and payer ids."""
    xwalk = xwalk if xwalk is not None else patient_crosswalk(b)
    records = encounters_of(b, "CSV").unionByName(encounters_of(b, "HL7")).unionByName(encounters_of(b, "CCDA"))
    return on_master_ids(records, xwalk).select(ENCOUNTER_UNION_COLUMNS)


# -- allergies ------------------------------------------------------------------------

# Suffixes dropped from allergen displays, and allergen-name prefixes (each followed by
# a digit, spaces optional) that give a display group.
DISPLAY_SUFFIX = r"\s*\((substance|organism|finding)\)\s*"
ALLERGEN_GROUPS = [
    (r"^Der\s?[fp]\s?\d", "house dust mite"),
    (r"^Ara\s?h\s?\d", "peanut"),
    (r"^Can\s?f\s?\d", "animal dander"),
    (r"^Fel\s?d\s?\d", "animal dander"),
    (r"^Jug\s?r\s?\d", "tree nut"),
    (r"^Che\s?a\s?\d", "tree nut"),
    (r"^Pen\s?n\s?\d", "mold"),
]


def standard_display(display: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(display)), DISPLAY_SUFFIX, "")


def display_group(display: Column) -> Column:
    out = standard_display(display)
    for pattern, group in reversed(ALLERGEN_GROUPS):
        out = F.when(display.rlike("(?i)" + pattern), F.lit(group)).otherwise(out)
    return out


def allergy_category(raw: Column) -> Column:
    c = F.lower(blank_to_null(raw))
    return (F.when(c.contains("medic") | c.contains("drug"), "medication").when(c.contains("food"), "food")
            .when(c.contains("env"), "environment").otherwise(F.coalesce(c, F.lit("unknown"))))


def allergy_severity(raw: Column) -> Column:
    s = F.lower(blank_to_null(raw))
    return (F.when(s.startswith("sev"), "SEVERE").when(s.startswith("mod"), "MODERATE")
            .when(s.startswith("mild"), "MILD").otherwise("UNKNOWN"))


SILVER_ALLERGY_COLUMNS = ["mpi_id", "patient_source_id", "event_dt", "code", "standard_display", "display_group",
                          "category", "severity", "reaction_text", "source_system"]


def _normalized(df: DataFrame) -> DataFrame:
    return df.select("mpi_id", "patient_source_id", "event_dt", "code",
                     standard_display(F.col("_display")).alias("standard_display"),
                     display_group(F.col("_display")).alias("display_group"),
                     allergy_category(F.col("_category")).alias("category"),
                     allergy_severity(F.col("_severity")).alias("severity"), "reaction_text", "source_system")


def allergy_events(b: Bronze, xwalk: DataFrame | None = None) -> DataFrame:
    """HL7, CSV and C-CDA allergy rows in the canonical shape, before de-duplication."""
    xwalk = xwalk if xwalk is not None else patient_crosswalk(b)
    al1 = b.hl7_segment("hl7_al1").select(
        F.col("patient_id").alias("patient_source_id"),
        F.coalesce(F.col("id_dt_ntz"), utc_wall(F.col("id_dt_tz")), F.col("id_dt_date").cast("timestamp_ntz")).alias(
            "event_dt"),
        blank_to_null(F.col("allergen_code")).alias("code"),
        F.coalesce(blank_to_null(F.col("allergen_text")), blank_to_null(F.col("allergen_code"))).alias("_display"),
        F.col("allergy_type_desc").alias("_category"), F.col("severity_desc").alias("_severity"),
        blank_to_null(F.col("reaction_first")).alias("reaction_text"),
        F.lit("HL7").alias("source_system"))
    hl7 = _normalized(resolve_master_id(al1, xwalk, "patient_source_id", "HL7", "MPI-HL7-"))
    a = b.csv("allergies").select(
        F.col("patient").alias("patient_source_id"), csv_wall(F.col("start")).alias("event_dt"),
        blank_to_null(F.col("code")).alias("code"), blank_to_null(F.col("description")).alias("_display"),
        F.coalesce(blank_to_null(F.col("type")), blank_to_null(F.col("category"))).alias("_category"),
        F.lit(None).cast("string").alias("_severity"), F.lit(None).cast("string").alias("reaction_text"),
        F.lit("CSV").alias("source_system"))
    csv = _normalized(resolve_master_id(a, xwalk, "patient_source_id", "CSV", "MPI-CSV-"))
    c = b.ccda_domain("allergies").select(
        F.col("patient_id").alias("_pid"), F.col("document_id").alias("patient_source_id"),
        F.col("start_iso").alias("event_dt"), F.col("substance_code").alias("code"),
        blank_to_null(F.col("substance_desc")).alias("standard_display"),
        F.coalesce(blank_to_null(F.col("substance_code_system")), F.lit("SUBSTANCE")).alias("display_group"),
        F.lit("UNKNOWN").alias("category"),
        F.coalesce(blank_to_null(F.upper(F.col("severity"))), F.lit("UNKNOWN")).alias("severity"),
        blank_to_null(F.col("reaction_desc")).alias("reaction_text"), F.lit("CCDA").alias("source_system"))
    ccda = resolve_master_id(c, xwalk, "_pid", "CCDA", None).select(SILVER_ALLERGY_COLUMNS)
    return hl7.select(SILVER_ALLERGY_COLUMNS).unionByName(csv.select(SILVER_ALLERGY_COLUMNS)).unionByName(ccda)


def silver_allergy(b: Bronze, xwalk: DataFrame | None = None) -> DataFrame:
    """One normalized allergy row per (mpi_id, code, event_dt, source_system)."""
    ev = allergy_events(b, xwalk)
    order = [x for c in ("patient_source_id", "standard_display", "display_group", "category", "severity",
                         "reaction_text") for x in nulls_last(F.col(c))]
    return pick_one(ev, ["mpi_id", "code", "event_dt", "source_system"], order)


# HL7 allergen code prefixes (ignoring case and optional spaces, then a digit) and the
# standard display each maps to when the lookup table has no row for the code.
ALLERGEN_CODE_PATTERNS = [
    (r"^der\s*[fp]\s*\d", "House dust mite (organism)"),
    (r"^ara\s*h\s*\d", "Peanut (substance)"),
    (r"^can\s*f\s*\d", "Animal dander (substance)"),
    (r"^jug\s*r\s*\d", "Tree nut (substance)"),
    (r"^che\s*a\s*\d", "Tree nut (substance)"),
    (r"^pen\s*n\s*\d", "Mold (organism)"),
]
ALLERGEN_DEFAULT = "Allergy to substance (finding)"


def allergies_unified(silver: DataFrame) -> DataFrame:
    """Silver allergies in the shape the medication-error rules read."""
    return silver.select(F.col("mpi_id").alias("patient_key"), F.col("standard_display").alias("allergen_term"),
                         F.col("reaction_text").alias("reaction"), "severity", F.col("event_dt").alias("start_dt"))


def allergen_code_normalization(b: Bronze, lookup: DataFrame) -> DataFrame:
    """HL7 allergen codes mapped to standard displays: lookup (case-insensitive), then patterns."""
    al1 = b.hl7_segment("hl7_al1").select("message_id", "filename", "file_row_number", "patient_id",
                                          F.col("allergen_code").alias("iuis_code_text"))
    lk = lookup.groupBy(F.lower(F.col("iuis_code_text")).alias("_k")).agg(
        F.min("normalized_display").alias("_display"))
    j = al1.join(lk, F.lower(F.col("iuis_code_text")) == F.col("_k"), "left")
    code = F.lower(F.coalesce(F.col("iuis_code_text"), F.lit("")))
    pat = F.lit(ALLERGEN_DEFAULT)
    for pattern, display in reversed(ALLERGEN_CODE_PATTERNS):
        pat = F.when(code.rlike(pattern), F.lit(display)).otherwise(pat)
    return j.select("message_id", "filename", "file_row_number", "patient_id", "iuis_code_text",
                    F.coalesce(F.col("_display"), pat).alias("normalized_display"))


def allergy_facts(silver: DataFrame) -> DataFrame:
    """Allergies with the content-hash key of their allergen."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("code", "standard_display")]
    return silver.withColumn("allergen_key", F.md5(F.concat_ws("|", *parts)))


def allergen_dimension(facts: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per allergen of the facts, with its standard code.

    The lookup is searched for the code, then for the display, ignoring case and outer blanks.
    """
    category = F.when(F.lower("category") != "unknown", F.col("category"))
    dim = facts.groupBy("allergen_key", F.coalesce("code", F.lit("")).alias("code"), "standard_display").agg(
        F.coalesce(F.min(category), F.lit("unknown")).alias("category"))
    known = lookup.groupBy(F.lower(F.trim("iuis_code_text")).alias("_name")).agg(
        F.min_by(F.struct("standard_system", "standard_code"), "iuis_code_text").alias("_standard"))
    for name, found in (("code", "_by_code"), ("standard_display", "_by_display")):
        dim = dim.join(known.select(F.col("_name").alias(f"{found}_name"), F.col("_standard").alias(found)),
                       F.lower(F.trim(name)) == F.col(f"{found}_name"), "left")
    standard = F.coalesce("_by_code", "_by_display")
    return dim.select("allergen_key", "code", "standard_display", standard["standard_system"].alias("standard_system"),
                      standard["standard_code"].alias("standard_code"), "category", F.lit(True).alias("is_active"))


# -- immunizations ----------------------------------------------------------------------

def immunization_union(b: Bronze) -> DataFrame:
    """CSV doses with patient, encounter, organization and provider, plus C-CDA doses."""
    pats = (first_by_position(b.csv("patients"), "id")
            .select(F.col("id").alias("_pid"),
                    F.concat_ws(" ", F.col("first"), F.col("last")).alias("_name"),
                    F.col("gender").alias("_gender"), F.col("city").alias("_city"), F.col("state").alias("_state")))
    encs = (first_by_position(b.csv("encounters"), "id")
            .select(F.col("id").alias("_eid"), F.col("organization").alias("_org"), F.col("provider").alias("_prov")))
    imm = b.csv("immunizations")
    j = (imm.join(pats, imm["patient"] == pats["_pid"], "left").join(encs, imm["encounter"] == encs["_eid"], "left"))
    csv = j.select(
        nvl_unknown(F.col("patient")).alias("patient_id"), nvl_unknown(F.col("_name")).alias("patient_name"),
        nvl_unknown(F.col("_gender")).alias("gender"), nvl_unknown(F.col("_city")).alias("city"),
        nvl_unknown(F.col("_state")).alias("state"), nvl_unknown(F.col("encounter")).alias("encounter_id"),
        F.to_date(csv_wall(F.col("date"))).alias("imm_date"), F.lit(None).cast("timestamp_ntz").alias("imm_ts"),
        nvl_unknown(F.col("code")).alias("code"), F.lit("CVX").alias("code_system"),
        nvl_unknown(F.col("description")).alias("description"), nvl_unknown(F.col("_org")).alias("organization_id"),
        nvl_unknown(F.col("_prov")).alias("provider_id"))
    c = b.ccda_domain("immunizations")
    raw = F.trim(F.col("start_raw"))
    unk = F.lit("Unknown")
    ccda = c.select(
        nvl_unknown(F.col("patient_id")).alias("patient_id"), unk.alias("patient_name"), unk.alias("gender"),
        unk.alias("city"), unk.alias("state"), unk.alias("encounter_id"),
        F.when(raw.rlike(r"^(\d{8}|\d{12}|\d{14})$"), F.try_to_date(F.substring(raw, 1, 8), "yyyyMMdd")).alias(
            "imm_date"),
        F.lit(None).cast("timestamp_ntz").alias("imm_ts"), nvl_unknown(F.col("code")).alias("code"),
        F.lit("CVX").alias("code_system"), nvl_unknown(F.col("description")).alias("description"),
        unk.alias("organization_id"), unk.alias("provider_id"))
    return csv.unionByName(ccda)
