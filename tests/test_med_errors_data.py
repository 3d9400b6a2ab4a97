"""Medication error rules against plain joins in DuckDB, over whole landed tables."""

import os

import duckdb

from clinlake import jobs
from clinlake.plans import med_errors


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


def test_rules_match_reference_sql(spark, data_dir, tmp_path):
    for sub in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sub)
        if not os.path.isdir(root):
            continue
        c = jobs.Context(spark, root)
        con = duckdb.connect()
        t = {}
        for name, df in {"medications_unified": c.meds, "silver_allergy": c.silver_allergy,
                         "diagnoses_unified": med_errors.diagnoses_unified(c.b, c.xwalk),
                         "drug_rules": c.landing.drug_rules}.items():
            path = str(tmp_path / sub / name)
            df.write.parquet(path)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
            t[name] = spark.read.parquet(path)
        dac = med_errors.drug_allergy_conflicts(t["medications_unified"], t["silver_allergy"])
        assert _norm(dac.collect()) == _norm(con.execute(med_errors.DRUG_ALLERGY_CONFLICTS_SQL).fetchall()), sub
        contra = med_errors.contraindications(t["medications_unified"], t["drug_rules"], t["diagnoses_unified"])
        want = con.execute(med_errors.CONTRAINDICATIONS_SQL).fetchall()
        assert len(want) > 0 and _norm(contra.collect()) == _norm(want), sub
