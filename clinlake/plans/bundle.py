"""All bronze tables of one landing, built lazily and shared by the silver and gold jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.plans import bronze_ccda, bronze_csv
from clinlake.plans.bronze_hl7 import HL7Bronze, segment_part
from clinlake.session import run_dir
from clinlake.sources.landing import Landing


_copies: list[str] = []


@contextmanager
def temporary_copies(spark: SparkSession) -> Iterator[None]:
    """Deletes at its end what :func:`materialize` wrote inside it, for jobs whose result lies elsewhere by then."""
    before = len(_copies)
    try:
        yield
    finally:
        for text in _copies[before:]:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(text)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        del _copies[before:]


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back from there.

    Used for intermediates that many branches of one plan read (parsed documents,
    lines with message ids): they are computed once, survive executor loss, and later
    scans prune columns and push filters down. With ``partition_by`` (the segment part
    of HL7 lines) each reader touches only its own partition.
    """
    path = run_dir(df.sparkSession, "materialized")
    _copies.append(path)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    # The written schema is given back, so partition values are never re-typed by inference.
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def lines_by_kind(lines: DataFrame) -> DataFrame:
    """Extract lines written once, in a partition per kind, for jobs that read many kinds."""
    return materialize(lines.withColumn("kind", bronze_csv.extract_kind(F.col("src_filename"))), partition_by="kind")


def records_by_kind(lines: DataFrame) -> DataFrame:
    """Extract records split into fields once, in a partition per kind.

    Lines are dealt out in order of kind and place before they are split: records of one kind often lie side by side
    in the input, where one task would split them all.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = lines.repartitionByRange(tasks, bronze_csv.extract_kind(F.col("src_filename")), *bronze_csv.LINEAGE)
    return materialize(bronze_csv.split_records(dealt), partition_by="kind")


class Bronze:
    """Lazy bronze DataFrames of a :class:`Landing`; nothing runs until an action."""

    def __init__(self, landing: Landing):
        self.landing = landing
        self.spark = landing.spark

    # CSV ------------------------------------------------------------------------
    def csv(self, kind: str) -> DataFrame:
        return bronze_csv.parse_csv_table(self.landing.csv_lines, kind)

    # HL7 ------------------------------------------------------------------------
    @cached_property
    def hl7(self) -> HL7Bronze:
        h = HL7Bronze(self.landing.hl7_lines)
        h.messages = materialize(h.messages.withColumn("segment_part", segment_part(F.col("segment_type"))), partition_by="segment_part")
        h.patient_ids = HL7Bronze.patient_ids_of(h.messages)
        return h

    def hl7_segment(self, name: str, *extra: str, keep_key: bool = False) -> DataFrame:
        return self.hl7.segment(name, tuple(extra), keep_key=keep_key)

    # C-CDA ----------------------------------------------------------------------
    @cached_property
    def ccda_parsed(self) -> DataFrame:
        return materialize(bronze_ccda.ccda_parse(self.landing.ccda_docs))

    def ccda_domain(self, domain: str) -> DataFrame:
        return bronze_ccda.domain_table(self.ccda_parsed, domain)

    @cached_property
    def ccda_identifiers(self) -> DataFrame:
        return bronze_ccda.ccda_identifiers(self.ccda_parsed)

    @cached_property
    def ccda_demographics(self) -> DataFrame:
        return bronze_ccda.ccda_demographics(self.ccda_parsed)


class SharedBronze(Bronze):
    """Bronze tables for jobs that build many tables: extract fields and HL7 patient ids are written once, too."""

    @cached_property
    def csv_records(self) -> DataFrame:
        return records_by_kind(self.landing.csv_lines)

    def csv(self, kind: str) -> DataFrame:
        return bronze_csv.table_of_records(self.csv_records, kind)

    @cached_property
    def hl7(self) -> HL7Bronze:
        h = super().hl7
        h.patient_ids = materialize(h.patient_ids)
        return h


class BuiltBronze(SharedBronze):
    """Bronze tables of a landing, read from ``tables`` (by name) as soon as they are there."""

    def __init__(self, landing: Landing, tables: dict[str, DataFrame]):
        super().__init__(landing)
        self.tables = tables

    def csv(self, kind: str) -> DataFrame:
        built = self.tables.get(f"csv_{kind}")
        return super().csv(kind) if built is None else built

    def hl7_segment(self, name: str, *extra: str, keep_key: bool = False) -> DataFrame:
        built = None if extra or keep_key else self.tables.get(name)
        return super().hl7_segment(name, *extra, keep_key=keep_key) if built is None else built

    def ccda_domain(self, domain: str) -> DataFrame:
        built = self.tables.get(f"ccda_{domain}")
        return super().ccda_domain(domain) if built is None else built
