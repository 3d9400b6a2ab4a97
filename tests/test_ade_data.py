"""ADE monthly rates against reference SQL in DuckDB, over silver allergies of whole landed tables."""

import os

import duckdb

from clinlake import jobs
from clinlake.plans import ade


def test_rates_match_reference_sql(spark, data_dir, tmp_path):
    for sub in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sub)
        if not os.path.isdir(root):
            continue
        path = str(tmp_path / sub)
        jobs.Context(spark, root).silver_allergy.write.parquet(path)
        sa = spark.read.parquet(path)
        got = ade.ade_rate_monthly(ade.ade_monthly(ade.ade_events(sa), sa))
        con = duckdb.connect()
        con.execute(f"CREATE VIEW silver_allergy AS SELECT * FROM read_parquet('{path}/*.parquet')")
        want = con.execute(ade.ADE_RATE_MONTHLY_FROM_SILVER_SQL).fetchall()
        norm = lambda rows: sorted(tuple(str(float(v)) if isinstance(v, float) or type(v).__name__ == "Decimal"
                                         else str(v) for v in r) for r in rows)
        assert len(want) > 0 and norm(got.collect()) == norm(want), sub
