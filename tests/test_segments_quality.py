"""Fields of every HL7 segment table, and the data-quality checks, against values worked out by hand.

All messages, names and numbers are made up for the tests.
"""

import datetime as dt

import pytest

from clinlake.plans import quality
from clinlake.plans.bronze_hl7 import HL7Bronze


def segment(name, **fields):
    """A segment line with the given fields (``f3="x"``); the others hold their own number."""
    last = max(int(k[1:]) for k in fields)
    return "|".join([name, *(fields.get(f"f{i}", str(i)) for i in range(1, last + 1))])


NOON = dt.datetime(2024, 1, 5, 10, 0)
LINES = {
    "hl7_evn": (segment("EVN", f2="20240105120000+0200", f3="", f6="20240105", f7="Main"),
                {"event_type_code": "1", "recorded_dt_tz": NOON, "planned_dt_raw": "", "planned_dt_tz": None, "event_reason_code": "4",
                 "operator_id_raw": "5", "event_occurred_tz": dt.datetime(2024, 1, 5), "event_facility": "Main"}),
    "hl7_al1": (segment("AL1", f2="DA^Drug", f3="70618^Penicillin^RX", f4="SV^Severe", f5="Rash~Hives~Cough", f6="20240105120000+0200"),
                {"set_id": "1", "allergy_type_code": "DA", "allergy_type_desc": "Drug", "allergen_code": "70618", "allergen_text": "Penicillin",
                 "allergen_code_system": "RX", "severity_code": "SV", "severity_desc": "Severe", "reaction_first": "Cough",
                 "reaction_list": "Cough, Hives, Rash", "id_dt_tz": NOON, "id_dt_ntz": dt.datetime(2024, 1, 5, 12), "id_dt_date": dt.date(2024, 1, 5)}),
    "hl7_in1": (segment("IN1", f2="P^Plan", f3="C^Company", f5="s1^s2^city^ST^12345", f15="T^Type", f16="Doe^Jane^Q", f18="19800101", f19="a^b^c^d^e", f24="x"),
                {"plan_id_code": "P", "plan_id_desc": "Plan", "company_id_code": "C", "company_id_desc": "Company", "company_name": "4",
                 "company_street_2": "s2", "company_postal": "12345", "company_contact_person": "6", "company_phone": "7", "group_name": "10",
                 "plan_type_code": "T", "plan_type_desc": "Type", "insured_last_name": "Doe", "insured_first_name": "Jane", "insured_middle_name": "Q",
                 "insured_relationship": "17", "insured_dob_tz": dt.datetime(1980, 1, 1), "insured_city": "c", "insured_postal": "e",
                 "assign_benefits": "20", "coordination_of_benefits": "21", "notice_admission_dt_raw": "x", "notice_admission_dt_tz": None}),
    "hl7_gt1": (segment("GT1", f3="Doe^Jim", f5="s1^^city^ST^9", f8="19700203", f14="000"),
                {"guarantor_last_name": "Doe", "guarantor_first_name": "Jim", "guarantor_street_1": "s1", "guarantor_city": "city", "guarantor_postal": "9",
                 "guarantor_phone_home": "6", "guarantor_phone_business": "7", "guarantor_dob_tz": dt.datetime(1970, 2, 3), "guarantor_sex": "9",
                 "guarantor_relationship": "11", "guarantor_ssn": "000"}),
    "hl7_dg1": (segment("DG1", f3="I10^Hypertension^ICD", f6="20240105100000", f7="A"),
                {"set_id": "1", "coding_method": "2", "diagnosis_code": "I10", "diagnosis_text": "Hypertension", "diagnosis_system": "ICD",
                 "diagnosis_desc": "4", "diagnosis_dt_tz": NOON, "diagnosis_type": "A"}),
    "hl7_orc": (segment("ORC", f1="CA", f9="20240105100000", f12="D7^House^Greg"),
                {"order_control": "CA", "placer_order_number": "2", "filler_order_number": "3", "order_status": "5", "transaction_dt_tz": NOON,
                 "ordering_provider_id": "D7", "ordering_provider_last": "House", "ordering_provider_first": "Greg"}),
    "hl7_obr": (segment("OBR", f4="24323-8^Panel^LN", f7="20240105100000", f25="F"),
                {"placer_order_number": "2", "filler_order_number": "3", "usi_code": "24323-8", "usi_text": "Panel", "usi_system": "LN",
                 "priority": "5", "observation_dt_tz": NOON, "result_status": "F"}),
    "hl7_obx": (segment("OBX", f3="718-7^Hemoglobin^LN", f5="13.5", f6="g/dL^grams", f14="20240105100000"),
                {"value_type": "2", "observation_id_code": "718-7", "observation_id_text": "Hemoglobin", "observation_id_system": "LN",
                 "observation_value": "13.5", "units_code": "g/dL", "units_text": "grams", "reference_range": "7", "abnormal_flags": "8",
                 "result_status": "11", "observation_dt_tz": NOON}),
    "hl7_nte": (segment("NTE", f3="  kept as written ^ & ~ "), {"set_id": "1", "source": "2", "comment": "  kept as written ^ & ~ "}),
}


@pytest.fixture(scope="module")
def message(spark):
    lines = ["MSH|^~\\&|S|F|R|H|20240101||ADT^A01|C1|P|2.5", "PID|1||P9^^^AA^MR^F1||Doe^Jane", *(line for line, _ in LINES.values())]
    rows = [("a.hl7", n, line, dt.datetime(2024, 1, 1)) for n, line in enumerate(lines, 1)]
    return HL7Bronze(spark.createDataFrame(rows, "filename string, file_row_number long, line string, load_ts timestamp_ntz"))


@pytest.mark.parametrize("table", LINES)
def test_segment_fields(message, table):
    (row,) = message.segment(table).collect()
    want = LINES[table][1] | {"message_id": "C1", "filename": "a.hl7", "patient_id": "P9", "patient_id_auth": "AA"}
    assert {k: row[k] for k in want} == want


def test_null_rates_bounds_links_and_placeholders(spark):
    day = dt.datetime(2024, 1, 5)
    rows = [("HL7", None, "e1", "UNKNOWN", None, "p"), ("HL7", day, None, "mild", "rash", None), ("CSV", NOON, "e2", None, "UNKNOWN", "p")]
    df = spark.createDataFrame(rows, "source_system string, event_dt timestamp, encounter_key string, severity string, reaction string, ordering_provider_id string")
    assert [tuple(r) for r in quality.dq_nulls_by_source(df).collect()] == [("HL7", 1, 2)]  # sources without a null have no row
    assert tuple(quality.dq_link_coverage(df).first()) == (2, 1)
    assert tuple(quality.dq_time_bounds(df, "event_dt").first()) == (day, NOON)
    assert tuple(quality.dq_unknown_counts(df).first()) == (2, 2, 1)


def test_latest_rows_are_ranked_with_ties_by_patient(spark):
    rows = [("HL7", m, dt.date(2024, 1, d) if d else None, "c", "x", "y") for m, d in (("m2", 3), ("m1", 3), ("m3", 4), ("m4", None))]
    df = spark.createDataFrame([*rows, ("CSV", "m0", dt.date(2025, 1, 1), "c", "x", "y")],
                               "source_system string, mpi_id string, event_dt date, code string, standard_display string, severity string")
    assert [(r["rank"], r.mpi_id) for r in quality.dq_latest_rows(df, 3).orderBy("rank").collect()] == [(1, "m3"), (2, "m1"), (3, "m2")]


def test_keys_and_repeated_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "1"), (None, "1")], "k string, l string")
    assert tuple(quality.dq_key_uniqueness({"t": (df, ["k", "l"])}).first()) == ("t", 4, 3)
    meds = spark.createDataFrame([("p", "c", "s", "f", 1), ("p", "c", "s", "g", 2), ("q", "c", None, "f", 3)],
                                 "patient string, code string, start string, src_filename string, src_row_number long")
    assert [tuple(r) for r in quality.dq_duplicate_rows(meds).collect()] == [("p", "c", "s", 2)]


def test_coverage_ratios(spark):
    # ratio, vaccinated in group and at all, to date in group and at all
    rows = [(0.5, 2, 4, 2, 4), (1.0, 3, 3, 3, 3), (1.0, 5, 4, 5, 5), (0.2, 1, 5, 7, 6)]
    kpi = spark.createDataFrame([(f"r{i}", *["x"] * 6, *r) for i, r in enumerate(rows)],
                                ", ".join(f"{c} string" for c in quality.SLICE_KEY) + ", coverage_month_ratio double, patients_vaccinated_group long, "
                                "patients_vaccinated_any long, patients_group_to_date long, patients_any_to_date long")
    assert tuple(quality.dq_ratio_profile(kpi).first()) == (2, 2, 4)
    assert {r.month for r in quality.dq_ratio_violations(kpi).collect()} == {"r2", "r3"}
    assert [(r.month, r.patients_vaccinated_any) for r in quality.dq_small_denominators(kpi).collect()] == [("r1", 3)]


def test_crosswalk_checks(spark):
    rows = [("A", "CSV", None, "c1"), ("A", "HL7", "h1", None), ("B", "CSV>HL7", "h2", "c2"), (" ", "CSV", None, "c3"), (None, "HL7", "h3", None)]
    xwalk = spark.createDataFrame(rows, "facility_name string, source_priority string, hl7_facility_id string, csv_facility_id string")
    got = {r.check_name: r.value for r in quality.dq_crosswalk(xwalk).collect()}
    assert got == {"blank_name": 2, "csv_only": 2, "hl7_only": 2, "both": 1, "unmatched": 4, "duplicate_name": 1}
