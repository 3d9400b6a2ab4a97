"""Raw line numbering across file splits, and streaming ingest that equals the batch job."""

import datetime as dt
import os
import random

from clinlake.jobs import Context
from clinlake.plans.bronze_hl7 import hl7_messages
from clinlake.sources.landing import read_raw_lines
from clinlake.streaming import jobs as streaming


def test_raw_line_numbers_across_splits(spark, tmp_path):
    rnd = random.Random(11)
    expected = {}
    for i in range(3):
        lines = [f"row {j} " + "x" * rnd.randrange(0, 80) for j in range(400 + 300 * i)]
        lines[5] = ""  # a blank line keeps its number
        path = tmp_path / f"f{i}.csv"
        path.write_text("\n".join(lines) + "\n")
        expected.update({(path.name, n): l for n, l in enumerate(lines, start=1)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")  # force several blocks per file
    try:
        got = {(os.path.basename(r.src_filename), r.src_row_number): r.raw_line
               for r in read_raw_lines(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def _write_landing(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


def test_hl7_stream_equals_batch_and_survives_restart(spark, tmp_path):
    rows = [("a.hl7", 1, "MSH|^~\\&|S|F|R|H|1||ADT^A01|C1", dt.datetime(2024, 1, 1)),
            ("a.hl7", 2, "PID|1||P1^^^A^MR", dt.datetime(2024, 1, 1)),
            ("b.ack", 1, "MSH|ack", dt.datetime(2024, 1, 2)),
            ("c.txt", 1, "EVN|before any MSH", dt.datetime(2024, 1, 3))]
    schema = "filename string, file_row_number long, line string, load_ts timestamp_ntz"
    land = tmp_path / "landing"
    _write_landing(spark, land, rows, schema, "hl7_lines")
    target, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    first = sorted(map(tuple, streaming.stream_hl7_files(spark, f"{land}/hl7_lines.parquet", target, ckpt).collect()))
    again = sorted(map(tuple, streaming.stream_hl7_files(spark, f"{land}/hl7_lines.parquet", target, ckpt).collect()))
    batch = hl7_messages(spark.createDataFrame(rows, schema), keep_load_ts=True).select(
        "filename", "file_row_number", "segment_type", "line", "message_id", "load_ts")
    assert first == again == sorted(map(tuple, batch.collect()))
    assert len(first) == 3


def land(spark, folder, name, rows, schema):
    """Add a file of rows to a landed table."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_messages_go_on_in_later_batches(spark, tmp_path):
    rows = [("a.hl7", i, f"MSH|^~\\&|S|F|R|H|1||ADT^A01|C{i}" if i % 4 == 1 else f"NTE|{i}", dt.datetime(2024, 1, 1)) for i in range(1, 30)]
    args = f"{tmp_path}/hl7_lines.parquet", f"{tmp_path}/bronze", f"{tmp_path}/checkpoint"
    # Each batch but the first begins inside a message.
    for part in (rows[:6], rows[6:7], rows[7:19], rows[19:]):
        land(spark, tmp_path, "hl7_lines", part, streaming.HL7_LINES)
        found = streaming.stream_hl7_files(spark, *args)
    assert {r.file_row_number: r.message_id for r in found.collect()} == {i: f"C{(i - 1) // 4 * 4 + 1}" for i in range(1, 30)}


# Documents and people are made up for the tests.
NAMESPACE = 'xmlns="urn:hl7-org:v3"'
MEDICATION = ('<component><section><title>Medications</title><entry><substanceAdministration><consumable>'
              '<manufacturedProduct><manufacturedMaterial><code code="{}" displayName="x"/></manufacturedMaterial>'
              '</manufacturedProduct></consumable></substanceAdministration></entry></section></component>')


def document(body, patient=""):
    return f'<ClinicalDocument {NAMESPACE}><id extension="D"/>{patient}<component><structuredBody>{body}</structuredBody></component></ClinicalDocument>'


def test_domain_tables_keep_the_latest_parsed_delivery(spark, tmp_path):
    day = lambda n: dt.datetime(2024, 1, n)
    batches = [[("a.xml", document(MEDICATION.format(2)), day(2)), ("b.xml", document(MEDICATION.format(5)), day(1)), ("c.xml", document(MEDICATION.format(7) * 2), day(1))],
               [("a.xml", document(MEDICATION.format(1)), day(1))],  # older than the delivery before it
               [("a.xml", "<broken", day(3)), ("b.xml", document(""), day(2))]]  # rejected; and a revision without medications
    args = f"{tmp_path}/ccda_docs.parquet", f"{tmp_path}/tables", f"{tmp_path}/checkpoint"
    expected = [[("a.xml", "2"), ("b.xml", "5"), ("c.xml", "7"), ("c.xml", "7")]] * 2 + [[("a.xml", "2"), ("c.xml", "7"), ("c.xml", "7")]]
    files = lambda: {f: os.stat(f).st_mtime_ns for f in map(str, (tmp_path / "tables" / "domains").rglob("*.parquet"))}
    before = {}
    for rows, want in zip(batches, expected):
        land(spark, tmp_path, "ccda_docs", rows, streaming.CCDA_DOCS)
        domains, manifest = streaming.stream_ccda_domains(spark, *args)
        assert sorted((r.file_name, r.code) for r in domains.collect()) == want
        touched = {spark.range(1).select(streaming.bucket_of(streaming.F.lit(r[0]))).first()[0] for r in rows}
        kept = {f for f in before if not any(f"/bucket={b}/" in f for b in touched)}
        assert all(files().get(f) == before[f] for f in kept)  # other buckets are not rewritten
        before = files()
    assert manifest.count() == 6 and manifest.where("status = 'parsed'").count() == 5
    assert streaming.stream_ccda_domains(spark, *args)[0].count() == 3 and files() == before


def test_events_follow_later_links_in_any_order(spark, tmp_path):
    message = lambda n, person, name: [
        f"MSH|^~\\&|S|F|R|H|20240101||ADT^A03|C{n}", f"EVN|A03|20240105||||2024010{n}120000",
        f"PID|1||{person}^^^A^MR||{name}^ANN||19800101|F", f"PV1|1|I|W^1^1^FAC||||||||||||||||V{n}" + "|" * 25 + "20240101"]
    hl7 = [("a.hl7", i, line, dt.datetime(2024, 1, 9)) for i, line in enumerate([x for n in range(1, 6) for x in message(n, f"H{n % 3}", f"DOE{n % 3}")], 1)]
    header = lambda name, line: [(line, f"x/{name}.csv", i) for i, line in enumerate(["header", *line], 1)]
    people = header("patients", [f"P{n},1980-01-01,,1,,,,Ann,Doe{n},,,M,w,n,F,b,a,c,s,c,f,z,1,2,3,4,5" for n in range(3)])
    plans = header("careplans", [f"c{n},2024-01-0{n + 1},,P{n},e{n},1,plan,2,phone call" for n in range(3)])
    rows = [("hl7_lines", r) for r in hl7] + [("csv_lines", r) for r in people + plans]
    schemas = {"hl7_lines": streaming.HL7_LINES, "csv_lines": streaming.CSV_LINES, "ccda_docs": streaming.CCDA_DOCS}
    results = []
    for seed in range(2):
        folder, mixed = tmp_path / str(seed), list(rows)
        if seed:
            random.Random(seed).shuffle(mixed)
        for part in (mixed,) if not seed else (mixed[:9], mixed[9:20], mixed[20:]):
            for name, schema in schemas.items():
                land(spark, folder, name, [r for n, r in part if n == name], schema)
            tables = streaming.stream_followup_events(spark, str(folder), f"{folder}/state")
        results.append({name: sorted(map(str, t.select(sorted(t.columns)).collect())) for name, t in tables.items()})
    assert results[0] == results[1]
    context = Context(spark, str(tmp_path / "0"))
    batch = {"encounter_union": context.encounter_union, "discharge_notifications": context.notifications, "post_discharge_contacts": context.contacts}
    assert results[0] == {name: sorted(map(str, t.select(sorted(t.columns)).collect())) for name, t in batch.items()}
    assert len(results[0]["discharge_notifications"]) == 5 and len(results[0]["post_discharge_contacts"]) == 3
    # People of both feeds share one master id, whichever came first.
    ids = lambda name: {r.mpi_id for r in tables[name].collect()}
    assert ids("encounter_union") == ids("post_discharge_contacts") and len(ids("encounter_union")) == 3
