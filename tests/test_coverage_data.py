"""Immunization coverage against grouping and correlated distinct counts in DuckDB, over whole landed tables."""

import os

import duckdb

from clinlake import jobs
from clinlake.plans import immunization


def test_coverage_matches_reference_sql(spark, data_dir, tmp_path):
    for sub in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sub)
        if not os.path.isdir(root):
            continue
        path = str(tmp_path / sub)
        jobs.Context(spark, root).enriched_doses.write.parquet(path)
        enr = spark.read.parquet(path)
        got = immunization.immunization_coverage(immunization.coverage_month(enr), immunization.coverage_to_date(enr))
        con = duckdb.connect()
        con.execute(f"CREATE VIEW immunization_enriched AS SELECT * FROM read_parquet('{path}/*.parquet')")
        want = con.execute(immunization.IMMUNIZATION_COVERAGE_SQL).fetchall()
        norm = lambda rows: sorted(tuple(str(v) for v in r) for r in rows)
        assert len(want) > 0 and norm(got.collect()) == norm(want), sub
