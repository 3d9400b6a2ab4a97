"""Boundary cases of the readmission fact, the upsert and the immunization coverage."""

import datetime as dt

from pyspark.sql import functions as F

from clinlake.plans import immunization, readmission
from clinlake.sources.sinks import upsert

D = dt.datetime(2024, 1, 1, 12, 0)


def enc(spark, rows):
    return spark.createDataFrame(rows, "encounter_id string, patient_id string, admit_ts timestamp_ntz, "
                                       "discharge_ts timestamp_ntz, encounter_class string, source_system string")


def test_readmission_boundaries(spark):
    rows = [
        ("e1", "p1", D - dt.timedelta(days=2), D, "IP", "CSV"),
        ("e2", "p1", D, D + dt.timedelta(days=1), "ambulatory", "CSV"),          # unknown class: ignored
        ("e3", "p1", D + dt.timedelta(days=30), None, "E", "CSV"),              # exactly 30 days: counts
        ("x1", "p2", D - dt.timedelta(days=1), D, "O", "CSV"),
        ("x2", "p2", D, None, "I", "CSV"),                                       # at the discharge instant: never
        ("x3", "p2", D + dt.timedelta(days=30, seconds=1), None, "I", "CSV"),   # one second late
        ("e1", "p3", D - dt.timedelta(days=1), D, "OBS", "HL7"),                 # same encounter id, other patient
    ]
    f = {(r.patient_id, r.encounter_id): r for r in readmission.fact_readmission(enc(spark, rows)).collect()}
    assert set(f) == {("p1", "e1"), ("p2", "x1"), ("p3", "e1")}
    assert f[("p1", "e1")].readmitted_in_30days_flag == 1 and f[("p1", "e1")].inpatient_to_emergency_readmission_flag == 1
    assert f[("p1", "e1")].next_admit_ts_to_emergency == D + dt.timedelta(days=30)
    assert f[("p2", "x1")].readmitted_in_30days_flag == 0 and f[("p2", "x1")].next_admit_ts_any is None
    assert f[("p3", "e1")].origin_class == "OBSERVATION" and f[("p3", "e1")].readmitted_in_30days_flag == 0


def test_upsert_twice_keeps_rows_and_created_at(spark):
    src = spark.createDataFrame([("1", "Ann", "Unknown"), ("2", "Bob", "X")], "id string, name string, city string")
    t1 = upsert(None, src, ["id"], now=F.lit(dt.datetime(2024, 1, 1)))
    upd = spark.createDataFrame([("1", "Unknown", "Paris")], "id string, name string, city string")
    t2 = upsert(t1, upd, ["id"], policy="coalesce", now=F.lit(dt.datetime(2024, 2, 1)))
    rows = {r.id: r for r in t2.collect()}
    assert rows["1"].name == "Ann" and rows["1"].city == "Paris"
    assert rows["1"].created_at == dt.datetime(2024, 1, 1) and rows["1"].updated_at == dt.datetime(2024, 2, 1)
    assert rows["2"].updated_at == dt.datetime(2024, 1, 1)
    t3 = upsert(t2, upd, ["id"], policy="coalesce", now=F.lit(dt.datetime(2024, 3, 1)))
    assert sorted((r.id, r.name, r.city, r.created_at) for r in t3.collect()) == sorted(
        (r.id, r.name, r.city, r.created_at) for r in t2.collect())


def test_coverage_example(spark):
    jan, feb = dt.date(2024, 1, 10), dt.date(2024, 2, 3)
    rows = [("p1", jan, "140"), ("p1", jan, "140"), ("p2", jan, "115"), ("p3", feb, "140")]
    imm = spark.createDataFrame([(p, d, c, "F", "C", "S", "O", "V", "x") for p, d, c in rows],
                                "patient_id string, imm_date date, code string, gender string, city string, "
                                "state string, organization_id string, provider_id string, description string")
    enr = immunization.immunization_enriched(imm, immunization.dim_vaccine(imm))
    cov = {(r.month, r.clinical_group): r for r in immunization.immunization_coverage(
        immunization.coverage_month(enr), immunization.coverage_to_date(enr)).collect()}
    j, f = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert set(cov) == {(j, "flu"), (j, "tdap"), (f, "flu")}
    assert (cov[(j, "flu")].patients_vaccinated_group, cov[(j, "flu")].patients_vaccinated_any, cov[(j, "flu")].doses) == (1, 2, 2)
    assert cov[(f, "flu")].coverage_month_ratio == 1.0
    assert (cov[(f, "flu")].patients_group_to_date, cov[(f, "flu")].patients_any_to_date) == (2, 3)


def test_drug_allergy_conflicts_match_brute_force(spark):
    import random

    from clinlake.plans.med_errors import drug_allergy_conflicts

    rnd = random.Random(5)
    drugs = ["penicillin V 500 MG", "Amoxicillin 250 MG", "aspirin 81 MG", "codeine 30 MG", "Zentavor"]
    allergens = ["penicillin", "aspirin", "", None, "codeine", "PENICILLIN"]
    meds = [(rnd.choice(["hot"] * 4 + ["a", "b"]), rnd.choice(drugs), D + dt.timedelta(days=i)) for i in range(40)]
    alls = [(rnd.choice(["hot", "a"]), rnd.choice(allergens), rnd.choice(["rash", None]), "MILD") for _ in range(15)]
    mdf = spark.createDataFrame(meds, "patient_key string, med_code_or_text string, start_dt timestamp_ntz")
    adf = spark.createDataFrame(alls, "mpi_id string, standard_display string, reaction_text string, severity string")
    got = sorted((r.patient_key, r.incident_datetime, r.reaction or "") for r in drug_allergy_conflicts(mdf, adf).collect())
    want = sorted((p, t, rx or "") for p, text, t in meds for q, a, rx, sev in alls
                  if p == q and a and a.strip() and a.upper() in text.upper())
    assert got == want


def test_contraindications_match_every_medication_rule_and_diagnosis(spark):
    from clinlake.plans import med_errors

    meds = spark.createDataFrame(
        [("p1", "314076 lisinopril 10 MG", D), ("p1", "aspirin", D), ("p2", "314076", D), ("p3", "x 310798 y", D)],
        "patient_key string, med_code_or_text string, start_dt timestamp_ntz")
    rules = spark.createDataFrame(
        [("314076", "38341003", "R1", "a"), ("aspirin", "", "R2", "b"), ("310798", "160903007", "R3", "c"),
         ("", "1", "R4", "d")], "drug_text_or_code string, contra_dx_code string, rule_id string, rule_desc string")
    dx = spark.createDataFrame([("p1", "38341003"), ("p2", "38341003"), ("p3", "160903007"), ("p3", "160903007")],
                               "patient_key string, code string")
    got = sorted((r.patient_key, r.error_rule_code, r.condition_code) for r in med_errors.contraindications(meds, rules, dx).collect())
    want = sorted((m.patient_key, r.rule_id, d.code) for m in meds.collect() for r in rules.collect() for d in dx.collect()
                  if r.drug_text_or_code and r.drug_text_or_code in m.med_code_or_text and m.patient_key == d.patient_key
                  and d.code.upper() == r.contra_dx_code.upper() != "")
    assert got == want and len(got) == 4
