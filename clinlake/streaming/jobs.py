"""Streaming jobs over landed tables or folders of landed files.

Every job works through what is new since its last run and then stops. A batch first writes its own rows to
a log, in a folder of its own, so a batch that Spark repeats after a failure replaces its rows. Tables whose
rows depend on several batches are kept in buckets of files: a batch derives the buckets anew
that its files lie in, from the log, and leaves the others untouched. So results depend neither on
the order of arrival nor on how input is split into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans import bronze_ccda, followup, silver
from clinlake.plans.bronze_hl7 import hl7_input, hl7_messages
from clinlake.plans.bundle import Bronze, temporary_copies
from clinlake.sources.landing import Landing

HL7_LINES = "filename string, file_row_number bigint, line string, load_ts timestamp_ntz"
CSV_LINES = "raw_line string, src_filename string, src_row_number bigint"
CCDA_DOCS = "file_name string, doc string, load_ts timestamp_ntz"
#: Session setting: how many buckets files are dealt into. A batch derives at least one of them anew, so large
#: landings need hundreds. It must not change once a table exists.
BUCKETS = "spark.clinlake.stream.buckets"
#: Segments that follow-up events and the patients in them come from.
EVENT_SEGMENTS = ("MSH", "PID", "EVN", "PV1")
#: Kinds of facts for the follow-up tables, as found in each feed.
FACTS = {"people": ("CSV", "HL7", "CCDA"), "encounters": ("CSV", "HL7", "CCDA"), "notifications": ("HL7", "CCDA"), "contacts": ("CSV",)}


def _glob(path: str) -> str:
    """A glob that matches exactly ``path``, so a single landed file can be streamed."""
    return path[:-1] + "[" + path[-1] + "]"


def stream_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parquet files under ``path`` (or the file itself) as a stream, oldest first."""
    return spark.readStream.schema(schema).option("latestFirst", "false").parquet(_glob(path))


def run_batches(stream: DataFrame, checkpoint: str, step: Callable[[DataFrame, int], None]) -> None:
    """Hand everything available now to ``step`` in batches, then stop (resumable from ``checkpoint``)."""
    q = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def write_batch(rows: DataFrame, log: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write a batch's rows to its own folder of ``log``, replacing those of an earlier attempt."""
    path = f"{log}/batch={batch_id:012d}"
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return path


def read_batches(spark: SparkSession, log: str, schema, before: int | None = None) -> DataFrame:
    """All batches written so far, or those before one of them; no rows if there is none yet."""
    try:
        rows = spark.read.schema(schema).parquet(log)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    if "batch" not in rows.columns:
        return rows
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def bucket_of(file_name: str | Column) -> Column:
    buckets = int(SparkSession.active().conf.get(BUCKETS, "8"))
    return F.pmod(F.xxhash64(file_name), F.lit(buckets)).cast("int").alias("bucket")


def log_in_buckets(rows: DataFrame, log: str, batch_id: int) -> tuple[list[int], DataFrame]:
    """Write a batch to a log in buckets. Returns the buckets it touches, and all rows logged in these so far."""
    path = write_batch(rows, log, batch_id, ("bucket",))
    spark, schema = rows.sparkSession, rows.schema
    touched = sorted(r.bucket for r in spark.read.schema(schema).parquet(path).select("bucket").distinct().collect())
    # Later batches are there if this one is repeated after a failure; their rows are right here too.
    return touched, read_batches(spark, log, schema).where(F.col("bucket").isin(touched))


def replace_parts(rows: DataFrame, path: str, by: list[str], parts: list[tuple]) -> None:
    """Replace whole partitions of the table at ``path``, be it by no rows at all; others keep their files.

    Each partition gets a row that is not ``present``, as Spark replaces no partition without rows.
    """
    marks = rows.sparkSession.createDataFrame(parts, rows.select(*by).schema).withColumn("present", F.lit(False))
    rows = rows.withColumn("present", F.lit(True)).unionByName(marks, allowMissingColumns=True)
    # Rebalancing puts a partition's rows into few files, and splits one that holds very many.
    (rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a table that :func:`replace_parts` writes."""
    return spark.read.parquet(path).where("present").drop("present")


# -- HL7 lines ------------------------------------------------------------------------------

BRONZE_LINES = "filename string, file_row_number bigint, segment_type string, line string, message_id string, load_ts timestamp_ntz"


def stream_hl7_files(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Land new HL7 lines with segment type and message id.

    A batch reads its own lines and, of what has landed before, only the first lines of messages (``MSH``) in
    the same files: a message may go on in a later batch. Files land front to back, or in chunks that start with a message.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        lines = hl7_input(batch).withColumn("landed", F.lit(False))
        known = read_batches(spark, f"{target}/starts", HL7_LINES, before=batch_id).withColumn("landed", F.lit(True))
        known = known.join(lines.select("filename").distinct(), "filename", "left_semi")
        found = hl7_messages(lines.unionByName(known), keep_load_ts=True, more=("landed",)).where("not landed")
        write_batch(found.select("filename", "file_row_number", "segment_type", "line", "message_id", "load_ts"), f"{target}/lines", batch_id)
        write_batch(lines.drop("landed").where(F.col("line").startswith("MSH")), f"{target}/starts", batch_id)

    run_batches(stream_table(spark, source, HL7_LINES), checkpoint, land)
    return read_batches(spark, f"{target}/lines", BRONZE_LINES)


# -- C-CDA documents ------------------------------------------------------------------------

def stream_ccda_files(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Land new C-CDA deliveries unchanged (empty and malformed ones included)."""
    run_batches(stream_table(spark, source, CCDA_DOCS), checkpoint, lambda b, i: write_batch(bronze_ccda.ccda_input(b), target, i))
    return read_batches(spark, target, CCDA_DOCS).dropDuplicates(["file_name", "load_ts"])


def stream_ccda_domains(spark: SparkSession, source: str, target: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Parse new deliveries and keep the eleven domain tables current: ``(domain rows, manifest)``.

    Each domain is a table of its own below ``<target>/domains``, with the rows of every file's latest parsed delivery.
    A revision replaces its file's rows in all of them, also where it has none; a rejected one
    replaces nothing, and an older one that arrives late changes nothing. The manifest has a row per delivery, written last.
    """
    def parse(batch: DataFrame, batch_id: int) -> None:
        parsed = bronze_ccda.ccda_parse(batch).withColumn("bucket", bucket_of("file_name"))
        touched, logged = log_in_buckets(parsed, f"{target}/parsed", batch_id)
        if touched:
            rows = bronze_ccda.domain_rows(bronze_ccda.latest_parsed(logged)).withColumn("bucket", bucket_of("file_name"))
            replace_parts(rows, f"{target}/domains", ["record_type", "bucket"], [(d, b) for d in bronze_ccda.DOMAINS for b in touched])
            new = spark.read.schema(parsed.schema).parquet(f"{target}/parsed/batch={batch_id:012d}")
            write_batch(bronze_ccda.ccda_manifest(new), f"{target}/manifest", batch_id)

    run_batches(stream_table(spark, source, CCDA_DOCS), checkpoint, parse)
    none = spark.createDataFrame([], bronze_ccda.PARSED_SCHEMA)
    manifest = read_batches(spark, f"{target}/manifest", bronze_ccda.ccda_manifest(none).schema)
    shape = bronze_ccda.domain_rows(none)
    rows = read_batches(spark, f"{target}/domains", shape.withColumn("present", F.lit(True)).schema).where("present")
    return rows.select(shape.columns), manifest.dropDuplicates(["file_name", "load_ts"])


# -- follow-up events -----------------------------------------------------------------------

def facts_of(b: Bronze, kind: str, source: str, *more: str) -> DataFrame:
    """Facts of one kind in one feed, under the feed's own person ids."""
    if kind == "contacts":
        return followup.care_plan_contacts(b)
    read = {"people": silver.people_of, "encounters": silver.encounters_of, "notifications": followup.notifications_of}[kind]
    return read(b, source, *more)


def stream_followup_events(spark: SparkSession, root: str, target: str) -> dict[str, DataFrame]:
    """Encounters, discharge notifications and contacts of everything landed so far, on their present master ids.

    New input of the three feeds is parsed once and kept as facts under the feeds' own person ids. Rows of the
    extracts and documents stand alone. A message's lines may arrive in different batches and in any
    order, so the lines that matter are logged, and a batch reads the buckets of its files again.
    Master ids are given at the end, from all people known by then: later data may link a
    patient of earlier events to other feeds, and then those events carry the new id too.
    """
    def keep(b: Bronze, source: str, parts: list[str], part: Column, *more: str) -> None:
        for kind, sources in FACTS.items():
            if source in sources:
                rows = facts_of(b, kind, source, *more)
                rows = (rows.distinct() if kind == "people" else rows).withColumn("part", part).drop(*more)
                replace_parts(rows, f"{target}/facts/{kind}", ["part"], [(p,) for p in parts])

    def landing(**tables: DataFrame) -> Bronze:
        return Bronze(Landing(spark, root, tables=tables))

    def extracts(batch: DataFrame, batch_id: int) -> None:
        keep(landing(csv_lines=batch), "CSV", [f"csv-{batch_id}"], F.lit(f"csv-{batch_id}"))

    def documents(batch: DataFrame, batch_id: int) -> None:
        with temporary_copies(spark):
            keep(landing(ccda_docs=batch), "CCDA", [f"ccda-{batch_id}"], F.lit(f"ccda-{batch_id}"))

    def messages(batch: DataFrame, batch_id: int) -> None:
        lines = hl7_input(batch).where(F.substring("line", 1, 3).isin(*EVENT_SEGMENTS)).withColumn("bucket", bucket_of("filename"))
        touched, logged = log_in_buckets(lines, f"{target}/hl7_lines", batch_id)
        if touched:
            with temporary_copies(spark):
                part = F.concat(F.lit("hl7-"), bucket_of("filename").cast("string"))
                keep(landing(hl7_lines=logged), "HL7", [f"hl7-{b}" for b in touched], part, "filename")

    for name, schema, step in (("csv_lines", CSV_LINES, extracts), ("ccda_docs", CCDA_DOCS, documents), ("hl7_lines", HL7_LINES, messages)):
        run_batches(stream_table(spark, f"{root}/{name}.parquet", schema), f"{target}/checkpoints/{name}", step)
    facts = {kind: read_parts(spark, f"{target}/facts/{kind}").drop("part") for kind in FACTS}
    links = silver.link_people(facts.pop("people"))
    names = {"encounters": "encounter_union", "notifications": "discharge_notifications", "contacts": "post_discharge_contacts"}
    return {names[kind]: silver.on_master_ids(rows, links) for kind, rows in facts.items()}
