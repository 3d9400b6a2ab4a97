"""The bucketed readmission fact against a plain range join in DuckDB, over whole landed tables."""

import os

import duckdb

from clinlake import jobs
from clinlake.plans import readmission, silver


def test_fact_matches_range_join(spark, data_dir, tmp_path):
    for sub in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sub)
        if not os.path.isdir(root):
            continue
        enc = silver.silver_encounters(jobs.Context(spark, root).b)
        path = str(tmp_path / f"enc_{sub}")
        enc.write.parquet(path)
        con = duckdb.connect()
        con.execute(f"CREATE VIEW silver_encounters AS SELECT * FROM read_parquet('{path}/*.parquet')")
        want = sorted(tuple(str(v) for v in r) for r in con.execute(
            readmission.FACT_READMISSION_FROM_ENCOUNTERS_SQL).fetchall())
        fact = readmission.fact_readmission(spark.read.parquet(path))
        cols = ["source_system", "patient_id", "encounter_id", "discharge_ts", "origin_class",
                "readmitted_in_30days_flag", "readmit_30d_to_inpatient", "readmit_30d_to_outpatient",
                "readmit_30d_to_emergency", "readmit_30d_to_observation", "next_admit_ts_any",
                "next_admit_ts_to_inpatient", "next_admit_ts_to_outpatient", "next_admit_ts_to_emergency",
                "next_admit_ts_to_observation"]
        got = sorted(tuple(str(v) for v in r) for r in fact.select(*cols).collect())
        assert len(got) > 0 and got == want, sub
