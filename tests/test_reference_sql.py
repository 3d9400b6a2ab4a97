"""Queries that have reference SQL, compared with DuckDB over the same landed tables."""

import os

import duckdb
import pytest

from clinlake import jobs
from clinlake.plans.bronze_csv import CSV_TABLE_SQL
from clinlake.plans.bronze_hl7 import HL7_MESSAGES_SQL, HL7_PATIENT_IDS_SQL

CASES = [
    ("landing_file_list", jobs.LANDING_FILE_LIST_SQL, jobs.landing_file_list),
    ("hl7_messages", HL7_MESSAGES_SQL, jobs.hl7_messages),
    ("hl7_patient_ids", HL7_PATIENT_IDS_SQL, jobs.hl7_patient_ids),
    *[(f"csv_{k}", CSV_TABLE_SQL[k], getattr(jobs, f"csv_{k}"))
      for k in ("patients", "encounters", "allergies", "immunizations", "medications", "careplans", "conditions",
                "observations", "organizations", "providers")],
]


def _norm(rows):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in rows)


@pytest.mark.parametrize("name,sql,job", CASES)
@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_dir, name, sql, job, sub):
    root = os.path.join(data_dir, sub)
    if not os.path.isdir(root):
        pytest.skip(f"{sub} is absent")
    con = duckdb.connect()
    for t in ("hl7_lines", "csv_lines", "ccda_docs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, root).collect()]
    assert _norm(got) == _norm(want)
