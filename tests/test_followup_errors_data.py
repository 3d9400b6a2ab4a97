"""Bucketed time joins of the follow-up and medication-error jobs against plain joins in DuckDB,
over whole landed tables."""

import os

import duckdb
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from clinlake import jobs
from clinlake.plans import followup, med_errors


def _as_wall(df):
    """Instants as UTC wall clock, so both engines read the same naive times."""
    return df.select(*[F.col(f.name).cast("timestamp_ntz").alias(f.name) if isinstance(f.dataType, TimestampType)
                       else F.col(f.name) for f in df.schema.fields])


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


def _views(spark, tmp_path, tables):
    con = duckdb.connect()
    for name, df in tables.items():
        path = str(tmp_path / name)
        _as_wall(df).write.parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con, {n: spark.read.parquet(str(tmp_path / n)) for n in tables}


def test_pairs_contacts_and_links(spark, data_dir, tmp_path):
    for sub in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sub)
        if not os.path.isdir(root):
            continue
        c = jobs.Context(spark, root)
        d = tmp_path / sub
        con, t = _views(spark, d, {
            "encounter_union": c.encounter_union, "discharge_notifications": c.notifications,
            "post_discharge_contacts": c.contacts, "medical_errors_dedup": c.errors_dedup,
            "encounters_unified": c.encounters_unified})
        pairs = followup.readmit_pairs(t["encounter_union"], 168)
        assert _norm(pairs.collect()) == _norm(con.execute(followup.READMIT_PAIRS_FROM_ENCOUNTERS_SQL).fetchall())
        fc = followup.first_contact(t["discharge_notifications"], t["post_discharge_contacts"])
        assert _norm(fc.collect()) == _norm(con.execute(followup.FIRST_CONTACT_SQL).fetchall())
        linked = med_errors.errors_with_encounter(t["medical_errors_dedup"], t["encounters_unified"], 48)
        assert _norm(linked.collect()) == _norm(con.execute(med_errors.ERRORS_WITH_ENCOUNTER_SQL).fetchall())
