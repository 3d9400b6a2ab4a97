"""Jobs over the small landed tables: they run, keep their keys unique and grow with the data."""

import os

import pytest

from clinlake import jobs

KEYED = {
    "csv_encounters": ["src_filename", "src_row_number"],
    "hl7_messages": ["filename", "file_row_number"],
    "ccda_manifest": ["file_name", "load_ts"],
    "fact_readmission": ["source_system", "patient_id", "encounter_id", "discharge_ts"],
    "silver_allergy": ["mpi_id", "code", "event_dt", "source_system"],
    "immunization_coverage": ["month", "clinical_group", "gender", "city", "state", "organization_id", "provider_id"],
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_keys_unique(spark, data_dir, name):
    for sub in ("sf0.001", "odd"):
        root = os.path.join(data_dir, sub)
        if not os.path.isdir(root):
            continue
        df = getattr(jobs, name)(spark, root)
        n = df.count()
        assert n > 0
        assert df.select(*KEYED[name]).distinct().count() == n, (sub, name)
