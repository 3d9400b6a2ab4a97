"""Tables that jobs publish beside their result, and lookups that replace lists of pairs."""

import datetime as dt
import random
from types import SimpleNamespace

from clinlake import jobs
from clinlake.plans import followup, med_errors, silver
from clinlake.sources.sinks import landing_store

T = dt.datetime(2024, 1, 1, 12, 0)


def test_readmission_flag_equals_the_list_of_pairs(spark):
    rng = random.Random(5)
    hour = lambda: T + dt.timedelta(minutes=30 * rng.randrange(4000))
    rows = [(rng.choice(["hot", "hot", "a", "b", None]), f"e{i}", hour(), hour() if i % 9 else None) for i in range(300)]
    rows += [("c", "same", T, T), ("c", "late", T + dt.timedelta(hours=169), None)]
    enc = spark.createDataFrame(rows, "mpi_id string, encounter_id string, admit_ts timestamp, discharge_ts timestamp")
    for hours in (1, 24, 168):
        pairs = {(r.mpi_id, r.index_encounter_id) for r in followup.readmit_pairs(enc, hours).collect()}
        assert {tuple(r) for r in followup.readmitted_encounters(enc, hours).collect()} == pairs


def test_cancelled_orders_find_their_order_line(spark):
    obr = spark.createDataFrame([("f", 1, 3, "P1", "x ", "A"), ("f", 1, 4, "P2", "X", "A"), ("f", 5, 7, "", "X", "A"), ("f", 5, 8, None, "X", None),
                                 ("f", 5, 9, "P1", "F", "A")],
                                "filename string, msh_row_number long, file_row_number long, placer_order_number string, result_status string, patient_id string")
    obr = obr.selectExpr("*", "CAST(NULL AS timestamp) AS observation_dt_tz")
    orc = spark.createDataFrame([("a", 1, 2, "P1", "other", T), ("f", 1, 2, "P1", "own", T), ("g", 1, 2, "P2", "second", T), ("b", 1, 2, "P2", None, T),
                                 ("a", 1, 3, "", "blank", T)],
                                "filename string, msh_row_number long, file_row_number long, placer_order_number string, ordering_provider_id string, transaction_dt_tz timestamp")
    bronze = SimpleNamespace(hl7_segment=lambda name, keep_key: {"hl7_obr": obr, "hl7_orc": orc}[name])
    xwalk = spark.createDataFrame([("m1", "A", None, None)], "mpi_id string, hl7_patient_id string, csv_patient_id string, ccda_patient_id string")
    got = [(r.patient_key, r.ordering_provider_id, r.incident_datetime) for r in med_errors.cancelled_orders(bronze, xwalk).collect()]
    assert sorted(got, key=str) == sorted([("m1", "own", T), ("m1", None, T), ("m1", None, None), (None, None, None)], key=str)


def test_allergen_dimension_takes_the_code_before_the_display(spark):
    rows = spark.createDataFrame([("Ara h 2", "Peanut", "unknown"), ("Ara h 2", "Peanut", "food"), (None, " DUST ", "Unknown"), ("zz", None, "drug")],
                                 "code string, standard_display string, category string")
    lookup = spark.createDataFrame([("ara H 2", "S", "1"), ("dust", "S", "2"), ("peanut", "S", "3")], "iuis_code_text string, standard_system string, standard_code string")
    facts = silver.allergy_facts(rows)
    dim = silver.allergen_dimension(facts, lookup)
    assert {(r.code, r.standard_code, r.category) for r in dim.collect()} == {("Ara h 2", "1", "food"), ("", "2", "unknown"), ("zz", None, "drug")}
    assert facts.join(dim, "allergen_key").count() == 4


def test_jobs_publish_their_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    store = landing_store(spark, folder)
    facts = jobs.allergen_star(spark, folder)
    assert store.read("dim_allergen").join(facts, "allergen_key").count() == facts.count() == store.read("fact_allergy").count() > 0
    fact = jobs.fact_readmission(spark, folder)
    assert store.read("fact_readmission").count() == fact.count() > 0
    first = jobs.payer_crosswalk(spark, folder).count()
    before = {r.mpi_payer_id: (r.created_at, r.updated_at) for r in store.read("map_payer_id").collect()}
    assert jobs.payer_crosswalk(spark, folder).count() == first == len(before) > 0
    for r in store.read("map_payer_id").collect():
        assert r.created_at == before[r.mpi_payer_id][0] and r.updated_at > before[r.mpi_payer_id][1]
