"""CSV line splitting and binding, checked against Python's csv module."""

import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinlake.functions.csvline import field_value, split_fields
from clinlake.plans.bronze_csv import csv_load_report, parse_csv_table


def python_fields(line):
    row = next(csv.reader([line], strict=False))
    return [f.strip() for f in row] if row else [""]


def spark_fields(spark, lines):
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "i int, line string")
    out = df.select("i", F.transform(split_fields(F.col("line")), lambda f: field_value(f)).alias("f"))
    return {r.i: list(r.f) for r in out.collect()}


CASES = [
    'a,b,c', 'a,,c', ',a', 'a,', '"x,y",z', '"He said ""hi""",2', '"a"b"c,d', 'ab"c,d', '"""', '""',
    '"unclosed, still one field', '  padded  ,\tx\t', ' "not quoted" ,y', 'NULL,,x', '"a""",b',
]


def test_fixed_cases_match_python_csv(spark):
    got = spark_fields(spark, CASES)
    for i, line in enumerate(CASES):
        assert got[i] == python_fields(line), line


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet='ab,"\t ', min_size=1, max_size=12), min_size=1, max_size=8))
def test_random_lines_match_python_csv(spark, lines):
    got = spark_fields(spark, lines)
    for i, line in enumerate(lines):
        assert got[i] == python_fields(line), repr(line)


def test_binding_header_blank_short_and_long_lines(spark):
    rows = [
        ("DATE,PATIENT,ENCOUNTER,CODE,DESCRIPTION,BASE_COST\r", "x/batch_000/immunizations.csv", 1),
        ('2020-01-05T10:00:00Z,p1,e1,08,"Hep B, ""pediatric""", 136.00\r', "x/batch_000/immunizations.csv", 2),
        ("\r", "x/batch_000/immunizations.csv", 3),
        ("2020-02-01,p2,,140", "x/batch_000/immunizations.csv", 4),
        ("2020-02-01,p3,e3,140,Flu,1.0,extra", "x/batch_000/immunizations.csv", 5),
        ("2020-02-01,p4,e4,140,Flu,1.0", "x/batch_000/immunizations_2.csv", 2),
        ("ignored,line", "x/batch_000/patients.csv", 2),
    ]
    lines = spark.createDataFrame(rows, "raw_line string, src_filename string, src_row_number long")
    out = {r.src_row_number if r.src_filename.endswith("s.csv") else -r.src_row_number: r
           for r in parse_csv_table(lines, "immunizations").collect()}
    assert set(out) == {2, 4, 5, -2}
    assert out[2].code == "08" and out[2].description == 'Hep B, "pediatric"' and out[2].base_cost == "136.00"
    assert out[4].encounter == "" and out[4].description is None and out[4].base_cost is None
    assert out[5].base_cost == "1.0"
    report = {r.src_filename: r for r in csv_load_report(lines).collect()}
    imm = report["x/batch_000/immunizations.csv"]
    assert (imm.extract_kind, imm.data_rows, imm.short_rows, imm.long_rows) == ("immunizations", 3, 1, 1)
    assert report["x/batch_000/immunizations_2.csv"].extract_kind == "immunizations"
