"""Fixity audit of web archives: Merkle trees over offset ranges, compared between replicas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.common import checkpointed, col

#: Bytes of an archive under one lowest node of its tree.
RANGE_BYTES = 1 << 18
#: Nodes under one node of the next level.
FANOUT = 16
#: Levels over the lowest; the highest node covers ``RANGE_BYTES * FANOUT**LEVELS`` bytes, 1 TiB.
LEVELS = 6


def record_hashes(records: DataFrame) -> DataFrame:
    """``(archive, offset, length, hash)`` of every record: the leaves of the trees.

    ``records`` has the archive's name, the record's byte offset in it, and ``record``, its bytes.
    """
    data = col(records, "record").cast("binary")
    return records.select(col(records, "archive").alias("archive"), col(records, "offset").cast("long").alias("offset"),
                          F.octet_length(data).cast("long").alias("length"), F.sha2(data, 256).alias("hash"))


def _parent(nodes: DataFrame, place: Column, *parts: str) -> DataFrame:
    """Nodes ``(archive, node, hash)`` over ``nodes``: each hashes its children in the order of their place."""
    children = F.sort_array(F.collect_list(F.struct(*parts)))
    text = F.array_join(F.transform(children, lambda c: F.concat_ws(":", *(c[p] for p in parts))), ",")
    return nodes.groupBy("archive", place.alias("node")).agg(F.sha2(text, 256).alias("hash"))


def merkle_levels(leaves: DataFrame) -> list[DataFrame]:
    """The tree's levels ``(archive, node, hash)`` from the lowest to the roots, one root per archive and TiB.

    The lowest nodes hash the offsets, lengths and hashes of the records that start in one range of
    :data:`RANGE_BYTES`; every further node hashes up to :data:`FANOUT` nodes. A group is never larger
    than its range has records, whatever the archive's size.
    """
    place = F.floor(F.col("offset") / RANGE_BYTES)
    levels = [checkpointed(_parent(leaves, place, "offset", "length", "hash"))]
    for _ in range(LEVELS):
        levels.append(checkpointed(_parent(levels[-1], F.floor(F.col("node") / FANOUT), "node", "hash")))
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas of a set of archives differ.

    Both have the columns ``archive``, ``offset`` and ``record``. Returns ``(archive, offset, status,
    length, replica_length, hash, replica_hash)`` with status ``changed``, ``missing`` (not in the
    replica) or ``extra`` (only there). The roots are compared first; each next level only under
    nodes that differ, and records only in the ranges that are left. Equal replicas give an
    empty result, and so do empty ones. A null archive is an archive of its own, records without an offset or without bytes are
    compared as such, and repeated records count as often as they are there: too few are missing, too many extra.
    """
    sides = [checkpointed(record_hashes(x)) for x in (original, replica)]
    trees = [merkle_levels(x) for x in sides]
    differing: DataFrame | None = None
    for level in range(LEVELS, -1, -1):
        mine, theirs = (t[level] for t in trees)
        if differing is not None:
            mine, theirs = (_under(x, F.floor(F.col("node") / FANOUT), differing) for x in (mine, theirs))
        # A node with one hash on both sides is in both; any other has a row without a partner.
        rows = mine.withColumn("side", F.lit(1)).union(theirs.withColumn("side", F.lit(-1)))
        rows = rows.groupBy("archive", "node", "hash").agg(F.sum("side").alias("more")).where("more <> 0")
        differing = checkpointed(rows.select("archive", "node").distinct())
    mine, theirs = (_under(x, F.floor(F.col("offset") / RANGE_BYTES), differing) for x in sides)
    key = ["archive", "offset", "length", "hash"]
    rows = mine.withColumn("side", F.lit(1)).union(theirs.withColumn("side", F.lit(-1)))
    rows = rows.groupBy(*key).agg(F.sum("side").alias("more")).where("more <> 0")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.abs("more"))))
    own = lambda name: F.max(F.when(F.col("more") > 0, F.col(name)))
    other = lambda name: F.max(F.when(F.col("more") < 0, F.col(name)))
    found = rows.groupBy("archive", "offset", "copy").agg(
        F.max("more").alias("most"), F.min("more").alias("least"), own("length").alias("length"), other("length").alias("replica_length"),
        own("hash").alias("hash"), other("hash").alias("replica_hash"))
    status = F.when(F.col("least") > 0, "missing").when(F.col("most") < 0, "extra").otherwise("changed")
    return found.select("archive", "offset", status.alias("status"), "length", "replica_length", "hash", "replica_hash")


def _under(rows: DataFrame, place: Column, nodes: DataFrame) -> DataFrame:
    """The rows whose ``place`` is one of ``nodes``."""
    nodes = nodes.select(F.col("archive").alias("of"), F.col("node").alias("parent"))
    return rows.join(nodes, rows["archive"].eqNullSafe(nodes["of"]) & place.eqNullSafe(nodes["parent"]), "left_semi")
