"""Input that breaks the rules of its format, made up for the tests."""

import datetime as dt

from pyspark.sql.types import IntegerType, StructField, StructType

from clinlake import jobs
from clinlake.plans.silver import resolve_master_id
from clinlake.sources import landing


def test_one_id_under_two_names_gives_one_row(spark):
    xwalk = spark.createDataFrame([("m2", "P1", None, None), ("m1", "P1", None, None), ("m3", None, "P1", None)],
                                  "mpi_id string, hl7_patient_id string, csv_patient_id string, ccda_patient_id string")
    rows = spark.createDataFrame([("P1", 1), ("P1", 2), ("P9", 3)], "pid string, n int")
    got = {(r.n, r.mpi_id) for r in resolve_master_id(rows, xwalk, "pid", "HL7", None).collect()}
    assert len(got) == 3 and {(1, "m1"), (2, "m1")} <= got


def test_malformed_hl7_lines_stay_lines(spark, tmp_path):
    long = "no bars here " + "z" * 300
    lines = ["MSH|^~\\&|A|B|C|D|20240101||ADT^A01|m1", "|x", long, "", "PID|1||77^^^H^MR||DOE^ANN"]
    now = dt.datetime(2024, 1, 1)
    spark.createDataFrame([("a.hl7", i + 1, x, now) for i, x in enumerate(lines)],
                          "filename string, file_row_number long, line string, load_ts timestamp_ntz").write.parquet(f"{tmp_path}/hl7_lines.parquet")
    got = {r.file_row_number: r.segment_type for r in jobs.hl7_messages(spark, str(tmp_path)).collect()}
    assert got == {1: "MSH", 2: "", 3: long, 4: None, 5: "PID"}
    assert jobs.hl7_pid(spark, str(tmp_path)).count() == 1


def test_file_times_and_rejected_records(spark, tmp_path):
    (tmp_path / "two words.hl7").write_text("MSH|1\nPID|2\n")
    assert all(r.load_ts for r in landing.read_hl7_files(spark, str(tmp_path)).collect())
    (tmp_path / "r.csv").write_text("a,b\n1,2\nx,3,4\n")
    schema = StructType([StructField("a", IntegerType()), StructField("b", IntegerType())])
    good, bad = landing.split_rejects(landing.read_csv(spark, str(tmp_path / "r.csv"), schema))
    assert [tuple(r) for r in good.collect()] == [(1, 2)] and [r[0] for r in bad.collect()] == ["x,3,4"] and bad.count() == 1
