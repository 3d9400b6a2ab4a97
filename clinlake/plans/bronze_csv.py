"""CSV bronze: landed extract lines to one all-string table per extract kind.

Each extract file lands as lines (``raw_line, src_filename, src_row_number``). A
file's kind is its base name without ``.csv`` and without a trailing ``_<digits>``
(``observations_2.csv`` is an ``observations`` file). Line 1 is the header; blank
lines are skipped; fields bind by position to the kind's columns, with an empty
field kept as ``''``, a missing trailing field as NULL, and extra fields dropped.
Everything stays text; lineage columns are kept on every record.

The whole load is one narrow map over the lines: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.csvline import field_value, split_fields, strip_one_cr
from clinlake.functions.text import base_name

# Column order of each extract kind, as in the header of its files.
CSV_COLUMNS: dict[str, list[str]] = {
    "allergies": ["start", "stop", "patient", "encounter", "code", "system", "description", "type",
                  "category", "reaction1", "description1", "severity1", "reaction2", "description2",
                  "severity2"],
    "careplans": ["id", "start", "stop", "patient", "encounter", "code", "description", "reasoncode",
                  "reasondescription"],
    "claims": ["id", "patientid", "providerid", "primarypatientinsuranceid", "secondarypatientinsuranceid",
               "departmentid", "patientdepartmentid", "diagnosis1", "diagnosis2", "diagnosis3", "diagnosis4",
               "diagnosis5", "diagnosis6", "diagnosis7", "diagnosis8", "referringproviderid", "appointmentid",
               "currentillnessdate", "servicedate", "supervisingproviderid", "status1", "status2", "statusp",
               "outstanding1", "outstanding2", "outstandingp", "lastbilleddate1", "lastbilleddate2",
               "lastbilleddatep", "healthcareclaimtypeid1", "healthcareclaimtypeid2"],
    "claims_transactions": ["id", "claimid", "chargeid", "patientid", "type", "amount", "method", "fromdate",
                            "todate", "placeofservice", "procedurecode", "modifier1", "modifier2",
                            "diagnosisref1", "diagnosisref2", "diagnosisref3", "diagnosisref4", "units",
                            "departmentid", "notes", "unitamount", "transferoutid", "transfertype", "payments",
                            "adjustments", "transfers", "outstanding", "appointmentid", "linenote",
                            "patientinsuranceid", "feescheduleid", "providerid", "supervisingproviderid"],
    "conditions": ["start", "stop", "patient", "encounter", "code", "description"],
    "devices": ["start", "stop", "patient", "encounter", "code", "description", "udi"],
    "encounters": ["id", "start", "stop", "patient", "organization", "provider", "payer", "encounterclass",
                   "code", "description", "base_encounter_cost", "total_claim_cost", "payer_coverage",
                   "reasoncode", "reasondescription"],
    "imaging_studies": ["id", "date", "patient", "encounter", "series_uid", "bodysite_code",
                        "bodysite_description", "modality_code", "modality_description", "instance_uid",
                        "sop_code", "sop_description", "procedure_code"],
    "immunizations": ["date", "patient", "encounter", "code", "description", "base_cost"],
    "medications": ["start", "stop", "patient", "payer", "encounter", "code", "description", "base_cost",
                    "payer_coverage", "dispenses", "totalcost", "reasoncode", "reasondescription"],
    "observations": ["date", "patient", "encounter", "category", "code", "description", "value", "units",
                     "type"],
    "organizations": ["id", "name", "address", "city", "state", "zip", "lat", "lon", "phone", "revenue",
                      "utilization"],
    "patients": ["id", "birthdate", "deathdate", "ssn", "drivers", "passport", "prefix", "first", "last",
                 "suffix", "maiden", "marital", "race", "ethnicity", "gender", "birthplace", "address", "city",
                 "state", "county", "fips", "zip", "lat", "lon", "healthcare_expenses", "healthcare_coverage",
                 "income"],
    "payers": ["id", "name", "ownership", "address", "city", "state_headquartered", "zip", "phone",
               "amount_covered", "amount_uncovered", "revenue", "covered_encounters", "uncovered_encounters",
               "covered_medications", "uncovered_medications", "covered_procedures", "uncovered_procedures",
               "covered_immunizations", "uncovered_immunizations", "unique_customers", "qols_avg",
               "member_months"],
    "payer_transitions": ["patient", "memberid", "start_date", "end_date", "payer", "secondary_payer",
                          "plan_ownership", "owner_name"],
    "procedures": ["start", "stop", "patient", "encounter", "code", "description", "base_cost", "reasoncode",
                   "reasondescription"],
    "providers": ["id", "organization", "name", "gender", "speciality", "address", "city", "state", "zip",
                  "lat", "lon", "encounters", "procedures"],
    "supplies": ["date", "patient", "encounter", "code", "description", "quantity"],
}

LINEAGE = ["src_filename", "src_row_number"]


def extract_kind(src_filename: Column) -> Column:
    """Kind of an extract file: base name without '.csv' and without a trailing '_<digits>'."""
    return F.regexp_replace(F.regexp_replace(base_name(src_filename), r"\.csv$", ""), r"_[0-9]+$", "")


def data_lines(raw_lines: DataFrame) -> DataFrame:
    """Record lines: line 1 of each file and lines empty after one trailing CR are dropped."""
    return (raw_lines
            .withColumn("_line", strip_one_cr(F.col("raw_line")))
            .filter((F.col("src_row_number") != 1) & (F.col("_line") != "")))


def bind_fields(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Split ``_line`` and bind fields by position to ``columns`` (all strings, plus lineage)."""
    split = lines.withColumn("_f", split_fields(F.col("_line")))
    return split.select(*[field_value(F.get(F.col("_f"), i)).alias(c) for i, c in enumerate(columns)],
                        *LINEAGE)


def lines_of_kind(raw_lines: DataFrame, kind: str) -> DataFrame:
    """Lines of files of one kind. The ``contains`` test reaches the Parquet scan as a pushed filter."""
    name = F.col("src_filename")
    return raw_lines.filter(name.contains(kind) & (extract_kind(name) == kind))


def parse_csv_table(raw_lines: DataFrame, kind: str, columns: list[str] | None = None) -> DataFrame:
    """Bronze table of one extract kind from landed lines."""
    cols = columns or CSV_COLUMNS[kind]
    return bind_fields(data_lines(lines_of_kind(raw_lines, kind)), cols)


def split_records(raw_lines: DataFrame) -> DataFrame:
    """Records of all kinds as arrays of their fields, for jobs that read many kinds; see :func:`table_of_records`."""
    lines = raw_lines.withColumn("kind", extract_kind(F.col("src_filename"))).where(F.col("kind").isin(*CSV_COLUMNS))
    return data_lines(lines).select("kind", F.transform(split_fields(F.col("_line")), field_value).alias("fields"), *LINEAGE)


def table_of_records(records: DataFrame, kind: str) -> DataFrame:
    """Bronze table of one extract kind from :func:`split_records`, the same as from its lines."""
    return records.where(F.col("kind") == kind).select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(CSV_COLUMNS[kind])], *LINEAGE)


def csv_table(kind: str):
    def parse(raw_lines: DataFrame) -> DataFrame:
        return parse_csv_table(raw_lines, kind)
    parse.__name__ = f"csv_{kind}"
    parse.__doc__ = f"Bronze ``{kind}`` extract: {len(CSV_COLUMNS[kind])} text columns plus lineage."
    return parse


csv_allergies = csv_table("allergies")
csv_careplans = csv_table("careplans")
csv_claims = csv_table("claims")
csv_claims_transactions = csv_table("claims_transactions")
csv_conditions = csv_table("conditions")
csv_devices = csv_table("devices")
csv_encounters = csv_table("encounters")
csv_imaging_studies = csv_table("imaging_studies")
csv_immunizations = csv_table("immunizations")
csv_medications = csv_table("medications")
csv_observations = csv_table("observations")
csv_organizations = csv_table("organizations")
csv_patients = csv_table("patients")
csv_payers = csv_table("payers")
csv_payer_transitions = csv_table("payer_transitions")
csv_procedures = csv_table("procedures")
csv_providers = csv_table("providers")
csv_supplies = csv_table("supplies")


def csv_load_report(raw_lines: DataFrame) -> DataFrame:
    """Per file: its kind, data rows, and rows with fewer or more fields than the kind's columns.

    One aggregation over the lines, combined map-side before the shuffle on file name.
    """
    ncols = F.create_map(*[x for k, v in CSV_COLUMNS.items() for x in (F.lit(k), F.lit(len(v)))])
    line = strip_one_cr(F.col("raw_line"))
    is_data = (F.col("src_row_number") != 1) & (line != "")
    n = F.size(split_fields(line))
    want = F.element_at(ncols, extract_kind(F.col("src_filename")))
    return (raw_lines.groupBy("src_filename")
            .agg(F.count_if(is_data).alias("data_rows"),
                 F.count_if(is_data & (n < want)).alias("short_rows"),
                 F.count_if(is_data & (n > want)).alias("long_rows"))
            .select("src_filename", extract_kind(F.col("src_filename")).alias("extract_kind"),
                    *[F.col(c).cast("long").alias(c) for c in ("data_rows", "short_rows", "long_rows")]))


def _csv_table_sql(kind: str) -> str:
    cols = ", ".join(f"fs[{i}] AS {c}" for i, c in enumerate(CSV_COLUMNS[kind], start=1))
    return rf"""
WITH l AS (
  SELECT src_filename, src_row_number, regexp_replace(raw_line, '\r$', '') AS line FROM csv_lines
  WHERE regexp_replace(regexp_replace(regexp_extract(src_filename, '[^/]*$'), '\.csv$', ''), '_[0-9]+$', '')
        = '{kind}'),
d AS (SELECT * FROM l WHERE src_row_number <> 1 AND line <> ''),
f AS (
  SELECT src_filename, src_row_number,
         list_transform(
           regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*(?:"[^,]*)?|[^,]*)', 1),
           lambda x: regexp_replace(
                  CASE WHEN starts_with(x, '"')
                       THEN replace(regexp_extract(x, '^"([^"]*(?:""[^"]*)*)', 1), '""', '"')
                            || regexp_extract(x, '^"[^"]*(?:""[^"]*)*"(.*)$', 1)
                       ELSE x END,
                  '^\s+|\s+$', '', 'g')) AS fs
  FROM d)
SELECT {cols}, src_filename, src_row_number FROM f
"""


# Reference SQL (DuckDB) for each extract kind's bronze table over a view ``csv_lines``.
CSV_TABLE_SQL = {kind: _csv_table_sql(kind) for kind in CSV_COLUMNS}


def csv_bronze_tables(raw_lines: DataFrame) -> dict[str, DataFrame]:
    """All 18 bronze tables of one landing."""
    return {kind: parse_csv_table(raw_lines, kind) for kind in CSV_COLUMNS}
