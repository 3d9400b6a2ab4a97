"""Table writers: full refresh, append, upsert, per-file replacement, clustered layout.

Parquet has no MERGE or DELETE, so every rewrite of a table lands in a new snapshot
folder ``<root>/<table>/v=<n>`` and readers take the newest complete one. A job can
therefore read a table and publish its next version in the same plan, and a failed
write leaves the previous snapshot current.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import real_value
from clinlake.session import shared_dir


class TableStore:
    """Named tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (metadata only, on the driver) -------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> list[int]:
        p, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if n.startswith("v=") and n[2:].isdigit():
                ok, _ = self._fs(f"{st.getPath().toString()}/_SUCCESS")
                if _.exists(ok):
                    out.append(int(n[2:]))
        return sorted(out)

    def current_path(self, name: str) -> str | None:
        v = self._versions(name)
        return f"{self.root}/{name}/v={v[-1]:06d}" if v else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no snapshot under {self.root}")
        return self.spark.read.parquet(path)

    def _next_path(self, name: str) -> str:
        v = self._versions(name)
        p, fs = self._fs(f"{self.root}/{name}")
        nxt = (v[-1] + 1) if v else 1
        if fs.exists(p):
            # skip folders of failed writes, which have no _SUCCESS marker
            names = {st.getPath().getName() for st in fs.listStatus(p)}
            while f"v={nxt:06d}" in names:
                nxt += 1
        return f"{self.root}/{name}/v={nxt:06d}"

    # -- writers ---------------------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Full refresh: publish ``df`` as the table's new snapshot and return a reader of it."""
        path = self._next_path(name)
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return self.spark.read.parquet(path)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows: the new snapshot is the current rows plus ``df``."""
        if self.exists(name):
            df = self.read(name).unionByName(df, allowMissingColumns=True)
        return self.overwrite(name, df)

    def upsert(self, name: str, df: DataFrame, keys: list[str], policy: str = "overwrite") -> DataFrame:
        """Merge ``df`` into the table, see :func:`upsert`."""
        return self.overwrite(name, upsert(self.read(name) if self.exists(name) else None, df, keys, policy))

    def write_clustered(self, name: str, df: DataFrame, cols: list[str]) -> DataFrame:
        """Publish rows range-partitioned and sorted by ``cols`` so scans on them prune files."""
        return self.overwrite(name, df.repartitionByRange(*cols).sortWithinPartitions(*cols))


def landing_store(spark: SparkSession, folder: str) -> TableStore:
    """The published tables of one landing, under the session's shared folder."""
    tag = hashlib.md5(folder.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_dir(spark)}/tables/{tag}")


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str], policy: str = "overwrite",
           now: Column | None = None) -> DataFrame:
    """MERGE semantics as a DataFrame: matched rows are updated, the rest inserted.

    ``policy='overwrite'`` takes every source value; ``'coalesce'`` keeps the target
    value where the source value is NULL, blank or 'Unknown'. ``created_at`` of matched
    rows is kept, ``updated_at`` is refreshed on matched and inserted rows, and
    target rows without a match pass through unchanged. One full outer join on the
    keys; no row is looked up one at a time.
    """
    now = now if now is not None else F.current_timestamp().cast("timestamp_ntz")
    value_cols = [c for c in source.columns if c not in keys and c not in ("created_at", "updated_at")]
    src = source.select(*keys, *value_cols).withColumn("_in_src", F.lit(True))
    if target is None:
        return src.select(*keys, *value_cols, now.alias("created_at"), now.alias("updated_at"))
    tgt = target.select(*keys, *value_cols, "created_at", "updated_at").withColumn("_in_tgt", F.lit(True))
    s, t = src.alias("s"), tgt.alias("t")
    joined = s.join(t, [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys], "full_outer")
    in_s, in_t = F.col("s._in_src").isNotNull(), F.col("t._in_tgt").isNotNull()
    out = []
    for k in keys:
        out.append(F.when(in_s, F.col(f"s.{k}")).otherwise(F.col(f"t.{k}")).alias(k))
    for c in value_cols:
        sv, tv = F.col(f"s.{c}"), F.col(f"t.{c}")
        if policy == "coalesce":
            if dict(source.dtypes)[c] == "string":
                merged = F.coalesce(real_value(sv), tv, sv)
            else:
                merged = F.coalesce(sv, tv)
        else:
            merged = sv
        out.append(F.when(in_s & in_t, merged).when(in_s, sv).otherwise(tv).alias(c))
    out.append(F.when(in_t, F.col("t.created_at")).otherwise(now).alias("created_at"))
    out.append(F.when(in_s, now).otherwise(F.col("t.updated_at")).alias("updated_at"))
    return joined.select(*out)


def replace_by_file(current: DataFrame | None, batch: DataFrame, files: DataFrame,
                    key: str = "file_name") -> DataFrame:
    """Idempotent reload: drop every current row of the batch's files, then add the batch.

    ``files`` lists the files the batch covers, so a file whose new delivery yields
    no rows still loses its old ones.
    """
    if current is None:
        return batch
    keep = current.join(files.select(key).distinct(), key, "left_anti")
    return keep.unionByName(batch, allowMissingColumns=True)
