"""C-CDA bronze: delivered XML documents to an ingest manifest, identifiers, sections,
demographics and eleven clinical domain tables.

Each delivery is parsed once on the executors (:mod:`clinlake.plans.ccda_xml`, one
Arrow batch at a time); a bad document only sets its own status. Everything after
that is Spark: choosing structured entries over narrative-table rows over list items
per delivery is an array filter inside the row (no shuffle), ``inline`` fans entries
out, and times are typed with JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, ArrayType, TimestampNTZType

from clinlake.functions.times import ccda_wall, digits_date
from clinlake.operators.dedup import pick_one
from clinlake.plans import ccda_xml

S = StringType()
_ENTRY = StructType([StructField(n, IntegerType() if n == "row_number" else S) for n in
                     ["domain", "origin", "row_number", "start_raw", "stop_raw", "description", "code_system",
                      "code", "value", "unit"]])
_DEMO_FIELDS = ["street_address_line", "city", "state", "postal_code", "country", "telecom", "id_root",
                "id_extension", "given_name", "family_name", "gender_code", "race_code", "ethnicity_code",
                "language_code", "birth_time"]
PARSED_SCHEMA = StructType([
    StructField("file_name", S), StructField("load_ts", TimestampNTZType()), StructField("head_md5", S),
    StructField("status", S), StructField("reason", S), StructField("doc_id_root", S),
    StructField("doc_id_extension", S),
    StructField("patient_ids", ArrayType(StructType([StructField(n, S) for n in ("root", "extension", "authority")]))),
    StructField("sections", ArrayType(StructType([StructField("position", IntegerType()), StructField("title", S),
                                                  StructField("code", S), StructField("code_system", S)]))),
    StructField("entries", ArrayType(_ENTRY)),
    StructField("tables", ArrayType(StructType([StructField("domain", S), StructField("lines", ArrayType(ArrayType(S)))]))),
    StructField("demographics", StructType([StructField(n, S) for n in _DEMO_FIELDS])),
])
DELIVERY = ["file_name", "load_ts"]
DOMAINS = ccda_xml.DOMAINS
# Headers that name a column of a narrative table; the first one found counts.
TABLE_HEADERS = {
    "start_raw": ["start", "start date", "start time"],
    "stop_raw": ["stop", "stop date", "stop time", "end"],
    "description": ["description", "substance", "allergen", "plan", "care plan", "activity", "item", "topic"],
    "code": ["code", "code / system", "code system"],
    "value": ["value", "result", "answer"],
    "unit": ["unit"],
}


def _register_parser_by_value() -> None:
    # The parser module travels inside the task closure, so executors need no install.
    from pyspark import cloudpickle
    try:
        cloudpickle.register_pickle_by_value(ccda_xml)
    except (ValueError, AttributeError):
        pass


def ccda_input(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("file_name").endswith(".xml"))


def ccda_parse(docs: DataFrame) -> DataFrame:
    """One row per ``.xml`` delivery: status, reason, ids, sections, entries, demographics.

    Documents are dealt out to all tasks first: few files may hold them, and moving a document
    costs far less than parsing it.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    _register_parser_by_value()
    src = ccda_input(docs).select(
        "file_name", F.col("load_ts").cast("timestamp_ntz").alias("load_ts"),
        F.md5(F.substring(F.encode(F.coalesce(F.col("doc"), F.lit("")), "UTF-8"), 1, 1024)).alias("head_md5"),
        "doc")
    src = src.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), *DELIVERY)
    return src.mapInArrow(ccda_xml.arrow_parser(to_arrow_schema(PARSED_SCHEMA)), PARSED_SCHEMA)


def parsed_only(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("status") == "parsed")


def _first(arr: Column, pred, field: str) -> Column:
    return F.get(F.filter(arr, pred), 0)[field]


def patient_id_expr() -> Column:
    ids = F.col("patient_ids")
    return F.coalesce(
        _first(ids, lambda x: (x["authority"] != "") & (x["extension"] != ""), "extension"),
        _first(ids, lambda x: x["extension"] != "", "extension"),
        _first(ids, lambda x: x["root"] != "", "root"),
        F.col("head_md5"))


def document_id_expr() -> Column:
    return F.coalesce(F.nullif(F.col("doc_id_extension"), F.lit("")), F.nullif(F.col("doc_id_root"), F.lit("")),
                      F.col("head_md5"))


def with_ids(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("patient_id", patient_id_expr()).withColumn("document_id", document_id_expr())


def ccda_identifiers(parsed: DataFrame) -> DataFrame:
    return parsed_only(parsed).select(*DELIVERY, patient_id_expr().alias("patient_id"),
                                      document_id_expr().alias("document_id"),
                                      F.size("patient_ids").cast("long").alias("patient_id_count"))


def ccda_sections(parsed: DataFrame) -> DataFrame:
    return (parsed_only(parsed).select(*DELIVERY, F.inline("sections"))
            .select(*DELIVERY, F.col("position").alias("section_position"), "title", "code", "code_system"))


def table_entries(domain: str) -> Column:
    """Entry records from the body rows of a delivery's narrative tables for ``domain``."""

    def record(header: Column, cells: Column) -> Column:
        def cell(name: str) -> Column:
            places = [F.nullif(F.array_position(header, h), F.lit(0)) for h in TABLE_HEADERS[name]]
            return F.coalesce(F.get(cells, F.coalesce(*places).cast("int") - 1), F.lit(""))

        # A code may follow the address of its code system in one cell.
        code = F.trim(cell("code"))
        system = F.regexp_extract(code, r"^(http\S*)\s(?:.*\s)?(\S+)$", 1)
        bare = F.when(system == "", code).otherwise(F.regexp_extract(code, r"(\S+)$", 1))
        values = {"domain": F.lit(domain), "origin": F.lit("table"), "row_number": F.lit(None).cast("int"),
                  "code_system": system, "code": bare}
        return F.struct(*(values.get(n, cell(n) if n in TABLE_HEADERS else None).alias(n) for n in _ENTRY.names))

    def rows(table: Column) -> Column:
        header = F.transform(F.get(table["lines"], 0), lambda h: F.lower(F.trim(h)))
        return F.transform(F.slice(table["lines"], 2, F.greatest(F.size(table["lines"]), F.lit(1))), lambda cells: record(header, cells))

    found = F.flatten(F.transform(F.filter("tables", lambda t: t["domain"] == domain), rows))
    return F.transform(found, lambda e, i: e.withField("row_number", i + 1))


def domain_entries(domain: str) -> Column:
    """The entry records a delivery contributes to ``domain``, after the narrative fallbacks."""
    mine = F.filter(F.col("entries"), lambda e: e["domain"] == domain)
    structured = F.filter(mine, lambda e: e["origin"] == "entry")
    if domain not in ccda_xml.NARRATIVE_DOMAINS:
        return structured
    table = table_entries(domain)
    chosen = F.when(F.size(structured) > 0, structured)
    if domain == "allergies":
        return chosen.otherwise(table)
    listed = F.filter(mine, lambda e: e["origin"] == "list")
    return chosen.when(F.size(table) > 0, table).otherwise(listed)


_CONTEXT = ["patient_id", "document_id"]


def _times(with_stop: bool) -> list[Column]:
    cols = [F.col("start_raw")]
    if with_stop:
        cols.append(F.col("stop_raw"))
    cols.append(ccda_wall(F.col("start_raw")).alias("start_iso"))
    if with_stop:
        cols.append(ccda_wall(F.col("stop_raw")).alias("stop_iso"))
    return cols


def _tail(domain: str) -> list[Column]:
    return [*[F.col(c) for c in _CONTEXT], F.lit("CCDA").alias("source_system"), F.lit(domain).alias("record_type")]


def domain_table(parsed: DataFrame, domain: str) -> DataFrame:
    """Rows of one clinical domain with document context and typed times."""
    rows = (with_ids(parsed_only(parsed))
            .select(*DELIVERY, *_CONTEXT, F.inline(domain_entries(domain))))
    base = [F.col("file_name"), F.col("load_ts")]
    if domain in ("results", "vitals", "functional_status"):
        cols = [*base, *_times(False), "description", "code_system", "code", "value", "unit", *_tail(domain)]
    elif domain == "immunizations":
        cols = [*base, *_times(False), "description", "code_system", "code", *_tail(domain)]
    elif domain == "allergies":
        cols = [*base, *_times(True), F.col("description").alias("substance_desc"),
                F.col("code_system").alias("substance_code_system"), F.col("code").alias("substance_code"),
                F.lit("").alias("reaction_desc"), F.lit("").alias("reaction_code_system"),
                F.lit("").alias("reaction_code"), F.lit("").alias("severity"), *_tail(domain)]
    elif domain == "social_history":
        cols = [*base, *_times(True), "description", "code_system", "code", "value", "unit", *_tail(domain)]
    else:
        cols = [*base, *_times(True), "description", "code_system", "code", *_tail(domain)]
    return rows.select(*cols)


def domain_rows(parsed: DataFrame) -> DataFrame:
    """Rows of all eleven domains in one shape and one pass; columns that a domain lacks are NULL."""
    rows = with_ids(parsed_only(parsed)).select(*DELIVERY, *_CONTEXT, F.inline(F.concat(*(domain_entries(d) for d in DOMAINS))))
    measured = F.col("domain").isin("results", "vitals", "functional_status")
    only = lambda c, test: F.when(test, F.col(c)).alias(c)
    return rows.select(
        F.col("domain").alias("record_type"), *DELIVERY, ccda_wall(F.col("start_raw")).alias("start_iso"),
        F.when(~measured & (F.col("domain") != "immunizations"), ccda_wall(F.col("stop_raw"))).alias("stop_iso"),
        "code", "code_system", "description", only("value", measured | (F.col("domain") == "social_history")),
        only("unit", measured | (F.col("domain") == "social_history")), *_CONTEXT)


def ccda_narrative_rows(parsed: DataFrame) -> DataFrame:
    """First narrative table of every allergy, plan and social section, one row per body row."""
    rows = F.concat(*(table_entries(d) for d in ccda_xml.NARRATIVE_DOMAINS))
    return (parsed_only(parsed).select(*DELIVERY, F.inline(rows))
            .select(*DELIVERY, "domain", "row_number", "start_raw", "stop_raw", "description", "code_system",
                    "code", "value", "unit"))


def ccda_manifest(parsed: DataFrame) -> DataFrame:
    """Ingest manifest: status, reason, per-domain row counts and ids for every delivery."""
    ok = F.col("status") == "parsed"
    counts = [F.when(ok, F.size(domain_entries(d))).otherwise(0).cast("long").alias(f"count_{d}")
              for d in DOMAINS]
    return parsed.select(*DELIVERY, "status", "reason", *counts,
                         F.when(ok, patient_id_expr()).alias("patient_id"),
                         F.when(ok, document_id_expr()).alias("document_id"))


def ccda_demographics(parsed: DataFrame) -> DataFrame:
    d = lambda n: F.col(f"demographics.{n}")
    return parsed_only(parsed).select(
        F.col("file_name").alias("doc_id"), "load_ts", d("street_address_line").alias("street_address_line"),
        d("city").alias("city"), d("state").alias("state"), d("postal_code").alias("postal_code"),
        d("country").alias("country"), d("telecom").alias("phone_raw"), d("telecom").alias("email_raw"),
        digits_date(d("birth_time")).alias("date_of_birth"), d("gender_code").alias("gender_code"),
        d("race_code").alias("race_code"), d("ethnicity_code").alias("ethnicity_code"),
        d("id_root").alias("patient_id_root"), d("id_extension").alias("patient_id_extension"),
        d("language_code").alias("language_code"), d("given_name").alias("given_name"),
        d("family_name").alias("family_name"))


def latest_parsed(parsed: DataFrame) -> DataFrame:
    """Per file, its latest parsed delivery (later rejected deliveries do not replace it)."""
    return pick_one(parsed_only(parsed), ["file_name"], [F.col("load_ts")], largest=True)
