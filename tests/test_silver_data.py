"""Silver encounters against reference SQL in DuckDB over the bronze tables of whole landings."""

import os

import duckdb

from clinlake import jobs
from clinlake.plans import silver


def test_silver_encounters_match_reference_sql(spark, data_dir, tmp_path):
    for sub in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sub)
        if not os.path.isdir(root):
            continue
        c = jobs.Context(spark, root)
        con = duckdb.connect()
        for name, df in {"csv_encounters": c.b.csv("encounters"),
                         "hl7_pv1": c.b.hl7_segment("hl7_pv1", "patient_id_list"),
                         "ccda_encounters": c.b.ccda_domain("encounters")}.items():
            path = str(tmp_path / sub / name)
            df.write.parquet(path)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
        want = con.execute(silver.SILVER_ENCOUNTERS_SQL).fetchall()
        got = silver.silver_encounters(c.b).collect()
        norm = lambda rows: sorted(tuple("" if v is None else str(v) for v in r) for r in rows)
        assert len(want) > 0 and norm(got) == norm(want), sub


def test_patient_crosswalk_matches_reference_sql(spark, data_dir, tmp_path):

    for sub in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sub)
        if not os.path.isdir(root):
            continue
        c = jobs.Context(spark, root)
        path = str(tmp_path / sub / "patient_records")
        silver.patient_records(c.b).write.parquet(path)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW patient_records AS SELECT * FROM read_parquet('{path}/*.parquet')")
        want = con.execute(silver.PATIENT_CROSSWALK_SQL).fetchall()
        got = c.xwalk.collect()
        norm = lambda rows: sorted(tuple("" if v is None else str(v) for v in r) for r in rows)
        assert len(want) > 0 and norm(got) == norm(want), sub
