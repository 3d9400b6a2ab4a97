"""Landing-zone readers.

The jobs consume three raw landings, each with file lineage:

* ``csv_lines``: ``raw_line, src_filename, src_row_number`` (one row per physical line)
* ``hl7_lines``: ``filename, file_row_number, line, load_ts``
* ``ccda_docs``: ``file_name, doc, load_ts`` (one row per delivered XML file)

plus two small lookups, ``allergen_codes`` and ``drug_rules``. :class:`Landing` reads
them from a folder of Parquet tables; :func:`read_raw_lines`, :func:`read_hl7_files`
and :func:`read_ccda_files` build the same shapes straight from landed text files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinlake.session import ensure_session

LANDING_TABLES = ("hl7_lines", "csv_lines", "ccda_docs", "allergen_codes", "drug_rules")


class Landing:
    """The landed tables under one root folder, read lazily as Parquet.

    ``tables`` replaces some of them with DataFrames already at hand, such as lines
    landed so far by a streaming job.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, DataFrame] | None = None):
        ensure_session(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @cached_property
    def hl7_lines(self) -> DataFrame:
        return self.table("hl7_lines").select(
            "filename", "file_row_number", "line", F.col("load_ts").cast("timestamp_ntz").alias("load_ts"))

    @cached_property
    def csv_lines(self) -> DataFrame:
        return self.table("csv_lines").select("raw_line", "src_filename", "src_row_number")

    @cached_property
    def ccda_docs(self) -> DataFrame:
        return self.table("ccda_docs").select(
            "file_name", "doc", F.col("load_ts").cast("timestamp_ntz").alias("load_ts"))

    @cached_property
    def allergen_codes(self) -> DataFrame:
        return self.table("allergen_codes")

    @cached_property
    def drug_rules(self) -> DataFrame:
        return self.table("drug_rules")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema=None,
               sep: str = "|") -> DataFrame:
    """Read a staged table: Parquet, delimited text (pipe by default) or JSON lines."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt in ("csv", "delimited"):
        return reader.options(sep=sep, header="true", escape='"', nullValue="NULL",
                              ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true").csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_csv(spark: SparkSession, path: str, schema, keep_rejects: bool = True) -> DataFrame:
    """Comma-separated extracts with a header, optional quotes, trimmed fields and 'NULL' as null.

    Malformed records never stop the load: with ``keep_rejects`` the raw text of a
    bad record lands in ``_corrupt_record`` (see :func:`split_rejects`).
    """
    from pyspark.sql.types import StringType, StructField, StructType

    fields = list(schema.fields)
    if keep_rejects:
        fields.append(StructField("_corrupt_record", StringType()))
    return (spark.read.schema(StructType(fields))
            .options(header="true", escape='"', nullValue="NULL", mode="PERMISSIVE",
                     columnNameOfCorruptRecord="_corrupt_record",
                     ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true")
            .csv(path))


def split_rejects(df: DataFrame, corrupt_col: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """Split a permissive load into (good rows, rejected rows).

    Spark refuses to read the corrupt-record column alone, so rejects also look at a data column.
    """
    good = df.filter(F.col(corrupt_col).isNull()).drop(corrupt_col)
    data = next(c for c in df.columns if c != corrupt_col)
    bad = df.filter(F.length(F.concat_ws("", corrupt_col, F.when(F.col(corrupt_col).isNotNull(), F.col(data).cast("string")))) > 0)
    bad = bad.filter(F.col(corrupt_col).isNotNull()).select(corrupt_col)
    return good, bad


def list_landing_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Staged files with size and modification time (contents are not read)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length", "modificationTime")


def read_raw_lines(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Every physical line of every file, header included, with its 1-based line number.

    Files are read line by line in splittable blocks, so one large file spreads over
    many tasks. A line's number is its position inside its block plus the line count
    of the file's earlier blocks; only the per-block counts (one row per block) are
    shuffled to compute those offsets. A trailing carriage return stays on the line.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = (reader.text(path)
           .select(F.col("value").alias("raw_line"),
                   F.col("_metadata.file_path").alias("src_filename"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("_seq")))
    in_block = Window.partitionBy("src_filename", "block_start").orderBy("_seq")
    numbered = raw.withColumn("_pos", F.row_number().over(in_block))
    blocks = numbered.groupBy("src_filename", "block_start").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("src_filename").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (numbered.join(offsets, ["src_filename", "block_start"])
            .select("raw_line", "src_filename",
                    (F.col("_offset") + F.col("_pos")).cast("long").alias("src_row_number")))


def read_hl7_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed ``.hl7`` and ``.txt`` files as ``filename, file_row_number, line, load_ts``.

    ``load_ts`` is the file's modification time as UTC wall time.
    """
    lines = read_raw_lines(spark, path, "*.{hl7,txt}")
    # Both sides name files by their metadata path, which is written the same way in either reader.
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{hl7,txt}")
             .load(path).select(F.col("_metadata.file_path").alias("src_filename"),
                                F.col("modificationTime").cast("timestamp_ntz").alias("load_ts")))
    return (lines.join(files, "src_filename", "left")
            .select(F.col("src_filename").alias("filename"), F.col("src_row_number").alias("file_row_number"),
                    F.col("raw_line").alias("line"), "load_ts"))


def read_ccda_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed ``.xml`` files, one row per file, as ``file_name, doc, load_ts``."""
    return (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.xml")
            .option("wholetext", "true").text(path)
            .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("doc"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("load_ts")))
