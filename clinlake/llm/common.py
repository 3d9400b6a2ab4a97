"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.session import shared_dir

#: Characters that separate words: space and the ASCII controls tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"


def col(df: DataFrame, name: str) -> Column:
    """The column ``name`` of ``df``, whatever characters the name holds."""
    return df["`" + name.replace("`", "``") + "`"]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    For small intermediates that several later steps read. The copy outlives lost
    executors, and Spark's cleaner may drop it once nothing refers to it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def replaced(text: Column, chars: str, by: str) -> Column:
    """``text`` with each of ``chars`` replaced by ``by``."""
    for c in chars:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def words_of(text: Column) -> Column:
    """The words of a text as an array: runs of anything but :data:`SPACES`; none for null."""
    return F.array_remove(F.split(F.coalesce(replaced(text, SPACES[1:], " "), F.lit("")), " "), "")
