"""C-CDA validation, extraction and narrative fallbacks on small documents made up for the test."""

import datetime as dt

from clinlake.plans import bronze_ccda

NS = 'xmlns="urn:hl7-org:v3"'


def doc(sections, ids='<id root="1.2" extension="P1" assigningAuthorityName="HOSP"/>'):
    body = "".join(f"<component><section>{s}</section></component>" for s in sections)
    return (f'<ClinicalDocument {NS}><id root="9.9" extension="D1"/><recordTarget><patientRole>{ids}'
            '<patient><name><given>Ann</given><family>Lee</family></name><birthTime value="19700102"/>'
            f'</patient></patientRole></recordTarget><component><structuredBody>{body}</structuredBody></component>'
            '</ClinicalDocument>')


MEDS = ('<title> Medication List </title><entry><substanceAdministration><effectiveTime><low value="20200101"/>'
        '<high value="202002011230"/></effectiveTime><consumable><manufacturedProduct><manufacturedMaterial>'
        '<code code="123" codeSystemName="RxNorm" displayName="aspirin 81 MG"/></manufacturedMaterial>'
        '</manufacturedProduct></consumable></substanceAdministration></entry>')
ALLERGY_TABLE = ('<title>ALERTS</title><code code="48765-2"/><text><table><thead><tr><th>Substance</th><th>Code</th>'
                 '<th>Start Date</th></tr></thead><tbody><tr><td>Peanut</td><td>http://x/sct 256349002</td>'
                 '<td>2021-01-22T00:07:00Z</td></tr><tr><td> </td><td></td><td></td></tr></tbody></table></text>')
PLAN_LIST = '<title>Plan</title><text><list><item>Call patient</item><item>Book <b>visit</b></item></list></text>'


def test_domains_and_fallbacks(spark):
    docs = spark.createDataFrame(
        [("a.xml", doc([MEDS, ALLERGY_TABLE, PLAN_LIST]), dt.datetime(2024, 1, 1)),
         ("b.xml", "<broken", dt.datetime(2024, 1, 2)), ("c.txt", doc([]), dt.datetime(2024, 1, 3))],
        "file_name string, doc string, load_ts timestamp_ntz")
    parsed = bronze_ccda.ccda_parse(docs)
    man = {r.file_name: r for r in bronze_ccda.ccda_manifest(parsed).collect()}
    assert set(man) == {"a.xml", "b.xml"}
    assert man["b.xml"].status == "rejected" and man["b.xml"].count_medications == 0
    a = man["a.xml"]
    assert (a.status, a.patient_id, a.document_id) == ("parsed", "P1", "D1")
    assert (a.count_medications, a.count_allergies, a.count_plan_of_care) == (1, 1, 2)
    med = bronze_ccda.domain_table(parsed, "medications").collect()[0]
    assert med.start_iso == dt.datetime(2020, 1, 1) and med.stop_iso == dt.datetime(2020, 2, 1, 12, 30)
    assert (med.code, med.code_system, med.description) == ("123", "RxNorm", "aspirin 81 MG")
    al = bronze_ccda.domain_table(parsed, "allergies").collect()[0]
    assert (al.substance_desc, al.substance_code, al.substance_code_system) == ("Peanut", "256349002", "http://x/sct")
    assert al.start_iso == dt.datetime(2021, 1, 22, 0, 7)
    plan = sorted(r.description for r in bronze_ccda.domain_table(parsed, "plan_of_care").collect())
    assert plan == ["Book visit", "Call patient"]
    demo = bronze_ccda.ccda_demographics(parsed).collect()[0]
    assert demo.date_of_birth == dt.date(1970, 1, 2) and demo.given_name == "Ann"


def test_patient_id_falls_back_to_hash(spark):
    d = doc([], ids='<id root=""/>')
    docs = spark.createDataFrame([("h.xml", d, dt.datetime(2024, 1, 1))], "file_name string, doc string, load_ts timestamp_ntz")
    import hashlib
    ident = bronze_ccda.ccda_identifiers(bronze_ccda.ccda_parse(docs)).collect()[0]
    assert ident.patient_id == hashlib.md5(d.encode()[:1024]).hexdigest() and ident.patient_id_count == 1


def test_table_without_head_takes_its_first_row(spark):
    table = ('<title>Allergies</title><text><table><tr><th>Allergen</th><th>Code</th><th>Start</th></tr>'
             '<tr><td>Latex</td><td>111</td><td>20210102</td></tr><tr><th>Egg</th><td>http://x/sct 222</td></tr></table></text>')
    body_only = '<title>Social</title><text><table><tbody><tr><td>a</td></tr></tbody></table></text>'
    docs = spark.createDataFrame([("a.xml", doc([table, body_only]), dt.datetime(2024, 1, 1))],
                                 "file_name string, doc string, load_ts timestamp_ntz")
    rows = bronze_ccda.ccda_narrative_rows(bronze_ccda.ccda_parse(docs)).orderBy("row_number").collect()
    assert [(r.row_number, r.description, r.code_system, r.code, r.start_raw, r.unit) for r in rows] == [
        (1, "Latex", "", "111", "20210102", ""), (2, "Egg", "http://x/sct", "222", "", "")]
