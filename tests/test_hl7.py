"""HL7 message assignment, patient id choice and time rules."""

import datetime as dt
import random

from pyspark.sql import functions as F

from clinlake.functions.times import hl7_instant, hl7_wall
from clinlake.operators.carry import carry_forward_latest
from clinlake.plans.bronze_hl7 import HL7Bronze, hl7_messages


def lines_df(spark, rows):
    return spark.createDataFrame(
        [(f, n, l, dt.datetime(2024, 1, 1)) for f, n, l in rows],
        "filename string, file_row_number long, line string, load_ts timestamp_ntz")


def test_messages_and_patient_ids(spark):
    rows = [
        ("a.hl7", 1, "FHS|batch"), ("a.hl7", 2, "MSH|^~\\&|S|F|R|H|20240101||ADT^A01|C1|P|2.5\r"),
        ("a.hl7", 3, "PID|1||X1^^^ZZ^SS~P9^^^AA^MR^F1~P8^^^BB^PI||Doe^Jane||19800101|F"),
        ("a.hl7", 4, "PID|2||SECOND^^^ZZ^MR"), ("a.hl7", 5, ""),
        ("a.hl7", 9, "MSH|^~\\&|S|F|R|H|20240101||ADT^A03|C2|P|2.5"),
        ("a.hl7", 10, "PID|1||Q1^^^AA^XX~Q2^^^BB^XX"),
        ("b.txt", 1, "MSH|^~\\&|S|F|R|H|20240101||ADT^A01|C1"), ("b.ack", 1, "MSH|ack"),
    ]
    h = HL7Bronze(lines_df(spark, rows))
    m = {(r.filename, r.file_row_number): r for r in h.messages.collect()}
    assert ("b.ack", 1) not in m
    assert m[("a.hl7", 1)].message_id is None and m[("a.hl7", 1)].msh_row_number is None
    assert m[("a.hl7", 2)].line.endswith("2.5") and m[("a.hl7", 2)].segment_type == "MSH"
    assert m[("a.hl7", 5)].segment_type is None and m[("a.hl7", 5)].message_id == "C1"
    assert m[("a.hl7", 10)].msh_row_number == 9 and m[("b.txt", 1)].message_id == "C1"
    p = {(r.filename, r.msh_row_number): r for r in h.patient_ids.collect()}
    # MR, PI and RI rank alike ahead of SS; then authority descending (BB before AA).
    # The second PID of a message is ignored.
    assert p[("a.hl7", 2)].patient_id == "P8" and p[("a.hl7", 2)].patient_id_auth == "BB"
    # No preferred type: authority descending.
    assert p[("a.hl7", 9)].patient_id == "Q2"
    pid = {r.file_row_number: r for r in h.segment("hl7_pid").collect()}
    assert pid[3].last_name == "Doe" and pid[3].dob_date == dt.date(1980, 1, 1) and pid[4].patient_id == "P8"


def test_carry_forward_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for f in ("f1", "f2", "big"):
        n = 200 if f == "big" else 30
        for i in range(1, n + 1):
            if rnd.random() < 0.3:
                continue  # positions jump, as in chunked files
            rows.append((f, i, rnd.random() < 0.1))
    df = spark.createDataFrame(rows, "g string, pos long, is_mark boolean")
    marker = F.when(F.col("is_mark"), F.struct(F.col("pos").alias("row"), F.col("pos").cast("string").alias("id")))
    got = {(r.g, r.pos): (r.m.row if r.m else None)
           for r in carry_forward_latest(df, ["g"], "pos", marker, "m", block_size=8).collect()}
    for g, pos, _ in rows:
        marks = [p for gg, p, mk in rows if gg == g and mk and p <= pos]
        assert got[(g, pos)] == (max(marks) if marks else None)


def test_time_rules(spark):
    vals = ["20240105103000+0530", "20240105103000-0800", "20240105103000", "20240105", "202401051030",
            "", "2024-01-05 10:00", "20230230", "20240105253000"]
    df = spark.createDataFrame([(v,) for v in vals], "raw string")
    out = {r.raw: (r.w, r.i) for r in df.select("raw", hl7_wall(F.col("raw")).alias("w"),
                                                 hl7_instant(F.col("raw")).alias("i")).collect()}
    assert out["20240105103000+0530"] == (dt.datetime(2024, 1, 5, 10, 30), dt.datetime(2024, 1, 5, 5, 0))
    assert out["20240105103000-0800"][1] == dt.datetime(2024, 1, 5, 18, 30)
    assert out["20240105103000"] == (dt.datetime(2024, 1, 5, 10, 30), dt.datetime(2024, 1, 5, 10, 30))
    assert out["20240105"] == (dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5))
    for bad in ("202401051030", "", "2024-01-05 10:00", "20230230", "20240105253000"):
        assert out[bad] == (None, None), bad


def test_messages_skip_non_hl7_files(spark):
    df = lines_df(spark, [("x.ack", 1, "MSH|a"), ("y.hl7", 1, "MSH|^~\\&|1|2|3|4|5||6|ID")])
    assert [r.filename for r in hl7_messages(df).collect()] == ["y.hl7"]
