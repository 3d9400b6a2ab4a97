"""HL7 v2 bronze: landed lines to messages, the best patient id per message, and
eleven typed segment tables.

A message runs from an ``MSH`` line to the next ``MSH`` of the same file and is
identified by (filename, msh_row_number), so a control id resent in another file
is another message. Lines before a file's first ``MSH`` belong to no message.

Plan shape: one skew-safe carry-forward (see :mod:`clinlake.operators.carry`)
assigns lines to messages; the patient id is one aggregate per message over PID
lines only; each segment table is a filter on segment type, a projection, and a
join to the per-message patient id on the message key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.csvline import strip_one_cr
from clinlake.functions.hl7 import comp, field, split_line
from clinlake.functions.times import hl7_instant, hl7_wall
from clinlake.operators.carry import carry_forward_latest

MSG_KEY = ["filename", "msh_row_number"]
PATIENT_COLS = ["patient_id", "patient_id_type", "patient_id_auth", "patient_id_facility"]
LINEAGE = ["message_id", "filename", "file_row_number"]
PREFERRED_ID_TYPES = ["MR", "PI", "RI"]


# Reference SQL (DuckDB) for hl7_messages over a view ``hl7_lines``.
HL7_MESSAGES_SQL = """
WITH l AS (
  SELECT filename, file_row_number,
         CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM hl7_lines WHERE filename LIKE '%.hl7' OR filename LIKE '%.txt'),
s AS (SELECT *, CASE WHEN line = '' THEN NULL ELSE split_part(line, '|', 1) END AS segment_type FROM l),
m AS (SELECT *, max(CASE WHEN segment_type = 'MSH' THEN file_row_number END) OVER (
        PARTITION BY filename ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        AS msh_row_number FROM s)
SELECT m.filename, m.file_row_number, m.segment_type, m.line,
       CASE WHEN m.msh_row_number IS NOT NULL THEN split_part(h.line, '|', 10) END AS message_id,
       m.msh_row_number
FROM m LEFT JOIN s h ON h.filename = m.filename AND h.file_row_number = m.msh_row_number
"""


# Reference SQL (DuckDB) for hl7_patient_ids over a view ``hl7_lines``.
HL7_PATIENT_IDS_SQL = """
WITH m AS (""" + HL7_MESSAGES_SQL + """),
fp AS (
  SELECT filename, msh_row_number, message_id, line,
         row_number() OVER (PARTITION BY filename, msh_row_number ORDER BY file_row_number) AS rn
  FROM m WHERE segment_type = 'PID' AND msh_row_number IS NOT NULL),
reps AS (
  SELECT filename, msh_row_number, message_id, split_part(line, '|', 4) AS patient_id_list,
         unnest(string_split(split_part(line, '|', 4), '~')) AS rep,
         unnest(range(1, len(string_split(split_part(line, '|', 4), '~')) + 1)) AS pos
  FROM fp WHERE rn = 1),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY filename, msh_row_number
           ORDER BY CASE WHEN split_part(rep, '^', 5) IN ('MR', 'PI', 'RI') THEN 0 ELSE 1 END,
                    split_part(rep, '^', 4) DESC, pos) AS pick
  FROM reps)
SELECT filename, msh_row_number, message_id, patient_id_list,
       split_part(rep, '^', 1) AS patient_id, split_part(rep, '^', 5) AS patient_id_type,
       split_part(rep, '^', 4) AS patient_id_auth, split_part(rep, '^', 6) AS patient_id_facility
FROM ranked WHERE pick = 1
"""


SEGMENTS = ("MSH", "PID", "EVN", "AL1", "PV1", "IN1", "GT1", "DG1", "ORC", "OBR", "OBX", "NTE")


def hl7_input(lines: DataFrame) -> DataFrame:
    """Only ``.hl7`` and ``.txt`` files are HL7 input (``.ack`` files are not)."""
    name = F.col("filename")
    return lines.filter(name.endswith(".hl7") | name.endswith(".txt"))


def segment_part(segment_type: Column) -> Column:
    """The partition that holds a line: one per known segment, one for anything else a file may hold."""
    return F.when(segment_type.isin(*SEGMENTS), segment_type).otherwise("other")


def of_segment(msgs: DataFrame, seg: str) -> DataFrame:
    """The lines of one segment; reads only its partition where ``msgs`` is partitioned."""
    rows = msgs.filter(F.col("segment_type") == seg)
    return rows.filter(F.col("segment_part") == seg) if "segment_part" in msgs.columns else rows


def hl7_messages(lines: DataFrame, keep_load_ts: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """Every input line with its segment type, message control id and the row of its MSH.

    ``more`` names further columns to keep.
    """
    more = (*(["load_ts"] if keep_load_ts else []), *more)
    line = strip_one_cr(F.col("line"))
    base = hl7_input(lines).select(
        "filename", "file_row_number", line.alias("line"),
        F.when(line != "", F.substring_index(line, "|", 1)).alias("segment_type"),
        *more)
    marker = F.when(F.col("segment_type") == "MSH",
                    F.struct(F.col("file_row_number").alias("row"),
                             F.split_part(F.col("line"), F.lit("|"), F.lit(10)).alias("id")))
    carried = carry_forward_latest(base, ["filename"], "file_row_number", marker, "_msh")
    return carried.select(
        "filename", "file_row_number", "segment_type", "line",
        F.col("_msh.id").alias("message_id"), F.col("_msh.row").alias("msh_row_number"),
        *more)


def _id_order(left: Column, right: Column) -> Column:
    """Comparator: preferred id type first, then authority descending, then list position."""
    return (F.when(left["pref"] < right["pref"], -1).when(left["pref"] > right["pref"], 1)
            .when(left["auth"] > right["auth"], -1).when(left["auth"] < right["auth"], 1)
            .when(left["pos"] < right["pos"], -1).when(left["pos"] > right["pos"], 1)
            .otherwise(0))


def hl7_patient_ids(msgs: DataFrame) -> DataFrame:
    """One best patient identifier per message, from the message's first PID line."""
    first_pid = (of_segment(msgs, "PID").filter(F.col("msh_row_number").isNotNull())
                 .groupBy(*MSG_KEY)
                 .agg(F.min(F.struct("file_row_number", "line", "message_id")).alias("_p")))
    pid3 = F.split_part(F.col("_p.line"), F.lit("|"), F.lit(4))
    reps = F.split(pid3, "~", -1)
    cands = F.transform(reps, lambda r, i: F.struct(
        F.when(comp(r, 5).isin(PREFERRED_ID_TYPES), 0).otherwise(1).alias("pref"),
        comp(r, 4).alias("auth"), i.alias("pos"), comp(r, 1).alias("id"), comp(r, 5).alias("type"),
        comp(r, 6).alias("fac")))
    best = F.get(F.array_sort(cands, _id_order), 0)
    return first_pid.select(
        *MSG_KEY, F.col("_p.message_id").alias("message_id"), pid3.alias("patient_id_list"),
        best["id"].alias("patient_id"), best["type"].alias("patient_id_type"),
        best["auth"].alias("patient_id_auth"), best["fac"].alias("patient_id_facility"))


def _segment(msgs: DataFrame, seg: str) -> DataFrame:
    return (of_segment(msgs, seg)
            .select(*LINEAGE, "msh_row_number", split_line(F.col("line")).alias("_f")))


def _with_patient(seg_rows: DataFrame, patients: DataFrame, cols: list[Column],
                  patient_cols: list[str] = PATIENT_COLS) -> DataFrame:
    extra = [c for c in patients.columns if c not in (*MSG_KEY, "message_id", *patient_cols)]
    pats = patients.select(*MSG_KEY, *patient_cols, *extra)
    rows = seg_rows.select(*LINEAGE, "msh_row_number", *cols)
    order = [c for c in rows.columns if c != "msh_row_number"] + [*patient_cols, *extra, "msh_row_number"]
    return rows.join(pats, MSG_KEY, "left").select(*order)


def _f(n: int) -> Column:
    return field(F.col("_f"), n)


def _parts(raw: Column, names: list[str]) -> list[Column]:
    return [comp(raw, k).alias(n) for k, n in enumerate(names, start=1) if n]


def _name_and_raw(n: int, name: str) -> tuple[Column, Column]:
    return _f(n).alias(name), _f(n)


def hl7_pid(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    name, addr, dob = _f(5), _f(11), _f(7)
    wall = hl7_wall(dob)
    return _with_patient(_segment(msgs, "PID"), patients, [
        _f(3).alias("patient_id_list"), name.alias("patient_name_raw"), dob.alias("dob_raw"),
        _f(8).alias("sex"), addr.alias("address_raw"),
        *_parts(name, ["last_name", "first_name", "middle_name"]),
        F.to_date(wall).alias("dob_date"), wall.alias("dob_ts_ntz"), hl7_instant(dob).alias("dob_ts_tz"),
        *_parts(addr, ["street_1", "street_2", "city", "state", "postal_code", "country"])])


def hl7_evn(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    return _with_patient(_segment(msgs, "EVN"), patients, [
        _f(1).alias("event_type_code"),
        _f(2).alias("recorded_dt_raw"), hl7_instant(_f(2)).alias("recorded_dt_tz"),
        _f(3).alias("planned_dt_raw"), hl7_instant(_f(3)).alias("planned_dt_tz"),
        _f(4).alias("event_reason_code"), _f(5).alias("operator_id_raw"),
        _f(6).alias("event_occurred_raw"), hl7_instant(_f(6)).alias("event_occurred_tz"),
        _f(7).alias("event_facility")])


def hl7_al1(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    reactions = F.split(_f(5), "~", -1)
    wall = hl7_wall(_f(6))
    return _with_patient(_segment(msgs, "AL1"), patients, [
        _f(1).alias("set_id"),
        _f(2).alias("allergy_type_raw"), *_parts(_f(2), ["allergy_type_code", "allergy_type_desc"]),
        _f(3).alias("allergen_raw"), *_parts(_f(3), ["allergen_code", "allergen_text", "allergen_code_system"]),
        _f(4).alias("severity_raw"), *_parts(_f(4), ["severity_code", "severity_desc"]),
        _f(5).alias("reaction_raw"), F.array_min(reactions).alias("reaction_first"),
        F.array_join(F.array_sort(reactions), ", ").alias("reaction_list"),
        _f(6).alias("id_dt_raw"), hl7_instant(_f(6)).alias("id_dt_tz"), wall.alias("id_dt_ntz"),
        F.to_date(wall).alias("id_dt_date")],
        patient_cols=["patient_id_list", *PATIENT_COLS])


def _doctor(n: int, prefix: str) -> list[Column]:
    return _parts(_f(n), [f"{prefix}_id", f"{prefix}_last_name", f"{prefix}_first_name"])


def hl7_pv1(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    loc, prior, svc, visit = _f(3), _f(6), _f(10), _f(19)
    room_raw = comp(loc, 2)
    room = F.regexp_replace(room_raw, r"^[-\s]+", "")
    room = F.when(room != "", room)
    return _with_patient(_segment(msgs, "PV1"), patients, [
        _f(1).alias("set_id"), _f(2).alias("patient_class"), loc.alias("assigned_location_raw"),
        _f(4).alias("admission_type"), _f(5).alias("preadmit_number"), prior.alias("prior_location_raw"),
        _f(7).alias("attending_raw"), _f(8).alias("referring_raw"), _f(9).alias("consulting_raw"),
        svc.alias("hospital_service_raw"), _f(15).alias("vip_indicator"), _f(16).alias("admitting_raw"),
        _f(18).alias("patient_type"), visit.alias("visit_number_raw"),
        _f(44).alias("admit_dt_raw"), _f(45).alias("discharge_dt_raw"),
        comp(loc, 1).alias("loc_point_of_care"), room_raw.alias("loc_room_raw"), room.alias("loc_room"),
        room.try_cast("bigint").alias("loc_room_numeric"),
        comp(loc, 4).alias("loc_facility"), comp(loc, 7).alias("loc_building"),
        comp(loc, 8).alias("loc_floor"), comp(loc, 9).alias("loc_description"),
        comp(prior, 1).alias("prior_point_of_care"), comp(prior, 2).alias("prior_room"),
        comp(prior, 4).alias("prior_facility"),
        *_doctor(7, "attending"), *_doctor(8, "referring"), *_doctor(9, "consulting"),
        *_doctor(16, "admitting"),
        comp(svc, 1).alias("hospital_service_code"), F.initcap(F.trim(comp(svc, 2))).alias("hospital_service_desc"),
        comp(visit, 1).alias("visit_number"), comp(visit, 4).alias("visit_assigning_authority"),
        hl7_instant(_f(44)).alias("admit_dt_tz"), hl7_instant(_f(45)).alias("discharge_dt_tz")])


def hl7_in1(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    addr5 = ["street_1", "street_2", "city", "state", "postal"]
    return _with_patient(_segment(msgs, "IN1"), patients, [
        _f(1).alias("set_id"),
        _f(2).alias("plan_id_raw"), *_parts(_f(2), ["plan_id_code", "plan_id_desc"]),
        _f(3).alias("company_id_raw"), *_parts(_f(3), ["company_id_code", "company_id_desc"]),
        _f(4).alias("company_name"),
        _f(5).alias("company_address_raw"), *_parts(_f(5), [f"company_{a}" for a in addr5]),
        _f(6).alias("company_contact_person"), _f(7).alias("company_phone"), _f(10).alias("group_name"),
        _f(15).alias("plan_type_raw"), *_parts(_f(15), ["plan_type_code", "plan_type_desc"]),
        _f(16).alias("insured_name_raw"),
        *_parts(_f(16), ["insured_last_name", "insured_first_name", "insured_middle_name"]),
        _f(17).alias("insured_relationship"),
        _f(18).alias("insured_dob_raw"), hl7_instant(_f(18)).alias("insured_dob_tz"),
        _f(19).alias("insured_address_raw"), *_parts(_f(19), [f"insured_{a}" for a in addr5]),
        _f(20).alias("assign_benefits"), _f(21).alias("coordination_of_benefits"),
        _f(24).alias("notice_admission_dt_raw"), hl7_instant(_f(24)).alias("notice_admission_dt_tz")])


def hl7_gt1(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    g = "guarantor_"
    return _with_patient(_segment(msgs, "GT1"), patients, [
        _f(1).alias("set_id"),
        _f(3).alias(g + "name_raw"), *_parts(_f(3), [g + "last_name", g + "first_name", g + "middle_name"]),
        _f(5).alias(g + "address_raw"),
        *_parts(_f(5), [g + a for a in ["street_1", "street_2", "city", "state", "postal"]]),
        _f(6).alias(g + "phone_home"), _f(7).alias(g + "phone_business"),
        _f(8).alias(g + "dob_raw"), hl7_instant(_f(8)).alias(g + "dob_tz"),
        _f(9).alias(g + "sex"), _f(11).alias(g + "relationship"), _f(14).alias(g + "ssn")])


def hl7_dg1(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    return _with_patient(_segment(msgs, "DG1"), patients, [
        _f(1).alias("set_id"), _f(2).alias("coding_method"),
        _f(3).alias("diagnosis_raw"), *_parts(_f(3), ["diagnosis_code", "diagnosis_text", "diagnosis_system"]),
        _f(4).alias("diagnosis_desc"),
        _f(6).alias("diagnosis_dt_raw"), hl7_instant(_f(6)).alias("diagnosis_dt_tz"),
        _f(7).alias("diagnosis_type")])


def hl7_orc(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    return _with_patient(_segment(msgs, "ORC"), patients, [
        _f(1).alias("order_control"), _f(2).alias("placer_order_number"), _f(3).alias("filler_order_number"),
        _f(5).alias("order_status"),
        _f(9).alias("transaction_dt_raw"), hl7_instant(_f(9)).alias("transaction_dt_tz"),
        _f(12).alias("ordering_provider_raw"),
        *_parts(_f(12), ["ordering_provider_id", "ordering_provider_last", "ordering_provider_first"])])


def hl7_obr(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    return _with_patient(_segment(msgs, "OBR"), patients, [
        _f(1).alias("set_id"), _f(2).alias("placer_order_number"), _f(3).alias("filler_order_number"),
        _f(4).alias("usi_raw"), *_parts(_f(4), ["usi_code", "usi_text", "usi_system"]),
        _f(5).alias("priority"),
        _f(7).alias("observation_dt_raw"), hl7_instant(_f(7)).alias("observation_dt_tz"),
        _f(25).alias("result_status")])


def hl7_obx(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    return _with_patient(_segment(msgs, "OBX"), patients, [
        _f(1).alias("set_id"), _f(2).alias("value_type"),
        _f(3).alias("observation_id_raw"),
        *_parts(_f(3), ["observation_id_code", "observation_id_text", "observation_id_system"]),
        _f(5).alias("observation_value"),
        _f(6).alias("units_raw"), *_parts(_f(6), ["units_code", "units_text"]),
        _f(7).alias("reference_range"), _f(8).alias("abnormal_flags"), _f(11).alias("result_status"),
        _f(14).alias("observation_dt_raw"), hl7_instant(_f(14)).alias("observation_dt_tz")])


def hl7_nte(msgs: DataFrame, patients: DataFrame) -> DataFrame:
    return _with_patient(_segment(msgs, "NTE"), patients, [
        _f(1).alias("set_id"), _f(2).alias("source"), _f(3).alias("comment")])


SEGMENT_TABLES = {
    "hl7_pid": hl7_pid, "hl7_evn": hl7_evn, "hl7_al1": hl7_al1, "hl7_pv1": hl7_pv1, "hl7_in1": hl7_in1,
    "hl7_gt1": hl7_gt1, "hl7_dg1": hl7_dg1, "hl7_orc": hl7_orc, "hl7_obr": hl7_obr, "hl7_obx": hl7_obx,
    "hl7_nte": hl7_nte,
}


class HL7Bronze:
    """Messages and patient ids of one landing, built once and shared by every segment table."""

    def __init__(self, lines: DataFrame):
        self.messages = hl7_messages(lines)
        self.patient_ids = hl7_patient_ids(self.messages)

    @staticmethod
    def patient_ids_of(messages: DataFrame) -> DataFrame:
        return hl7_patient_ids(messages)

    def segment(self, name: str, extra_patient_cols: tuple[str, ...] = (), keep_key: bool = False) -> DataFrame:
        """One segment table; ``extra_patient_cols`` (such as ``patient_id_list``) are appended,
        and ``keep_key`` keeps ``msh_row_number`` so segments of one message can be joined."""
        pats = self.patient_ids.select(*MSG_KEY, *PATIENT_COLS, *extra_patient_cols)
        if name == "hl7_al1":
            pats = self.patient_ids
        out = SEGMENT_TABLES[name](self.messages, pats)
        return out if keep_key else out.drop("msh_row_number")
