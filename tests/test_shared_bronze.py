"""Bronze tables that many tables of one run read are split and parsed once, by all tasks. Lines are made up for the tests."""

import pytest

from clinlake import refresh_jobs
from clinlake.plans import bronze_csv, bundle
from clinlake.sources.landing import Landing

LINES = "raw_line string, src_filename string, src_row_number long"


@pytest.fixture
def landing(spark):
    rows = [("ID,START", "x/encounters.csv", 1), ("\r", "x/encounters.csv", 2), ('"e,""1""", 2024-01-01 \r', "x/encounters.csv", 3),
            ("notes", "x/other.csv", 2), ("p1", "x/patients_2.csv", 2)]
    rows += [(f"e{i},2024-01-02," + "," * (i % 20), "x/encounters.csv", i) for i in range(4, 400)]
    return Landing(spark, "unused", {"csv_lines": spark.createDataFrame(rows, LINES).coalesce(1)})


def test_kpi_families_refreshed_together_split_the_extracts_once(spark, landing, monkeypatch):
    splits = []
    split = bundle.records_by_kind
    monkeypatch.setattr(bundle, "records_by_kind", lambda lines: splits.append(1) or split(lines))
    monkeypatch.setattr(refresh_jobs, "Context", lambda spark, root, context=refresh_jobs.Context: context(spark, root, landing))
    family = lambda kind: lambda spark, root, ctx=None: (ctx or refresh_jobs.Context(spark, root)).b.csv(kind)
    monkeypatch.setattr(refresh_jobs, "GOLD_FAMILIES", {"a": family("encounters"), "b": family("patients")})
    assert {tuple(r) for r in refresh_jobs.gold_refresh(spark, "unused").collect()} == {("a", 397), ("b", 1)}
    assert len(splits) == 1


def test_shared_extracts_equal_those_parsed_alone_and_lie_in_several_files(landing):
    shared = bundle.BuiltBronze(landing, {})
    for kind in ("encounters", "patients", "payers"):
        alone = bronze_csv.parse_csv_table(landing.csv_lines, kind)
        assert shared.csv(kind).columns == alone.columns
        assert sorted(map(str, shared.csv(kind).collect())) == sorted(map(str, alone.collect()))
    assert len(shared.csv("encounters").inputFiles()) > 1


def test_built_segments_are_read_back(spark, landing):
    built = spark.createDataFrame([("m1",)], "message_id string")
    assert bundle.BuiltBronze(landing, {"hl7_pv1": built}).hl7_segment("hl7_pv1") is built
