"""Match candidates, census, research encounters, quarantine and readmission risk against plain computations.

People, messages and documents are made up for the tests.
"""

import collections
import datetime as dt
import itertools
import random

import pytest

from clinlake.plans import census, matching, readmission, research, risk

DAY = dt.timedelta(days=1)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_match_candidates_equal_all_pairs(spark):
    rnd = random.Random(2)
    name = lambda: "".join(rnd.choices("abñ", k=rnd.randrange(1, 6)))
    people = [(f"m{i:03}", rnd.choice([name(), " Ann ", "LEE", None, " "]), rnd.choice([name(), "Lee", "ann"]), rnd.choice([dt.date(1980, 1, 1), dt.date(1981, 1, 1), None]))
              for i in range(120)]
    expected = {}
    shaped = [(m, (f or "").strip().upper(), (l or "").strip().upper(), d) for m, f, l, d in people]
    for x, y in itertools.combinations([p for p in shaped if p[1] and p[2] and p[3]], 2):
        if x[3] == y[3]:
            (a, na), (b, nb) = sorted([(x, f"{x[1]} {x[2]}"), (y, f"{y[1]} {y[2]}")], key=lambda p: (p[1], p[0][0]))
            distance = edits(na, nb)
            method = "EXACT" if na == nb else "SWAPPED" if (a[1], a[2]) == (b[2], b[1]) else "SIMILAR" if distance <= 2 else None
            if method:
                expected[a[0], b[0]] = method, 100 if method != "SIMILAR" else 100 * (1 - distance / max(len(na), len(nb)))
    got = matching.match_candidates(spark.createDataFrame(people, "mpi_id string, first_name string, last_name string, dob date")).collect()
    assert len(got) == len(expected) and {m for m, _ in expected.values()} == {"EXACT", "SWAPPED", "SIMILAR"}
    for r in got:
        method, score = expected[r.mpi_id_a, r.mpi_id_b]
        assert r.match_method == method and abs(float(r.confidence_score) - score) < 0.006


def test_match_candidates_gather_no_names_for_broadcasts(spark):
    people = spark.createDataFrame([("m1", "Ann", "Lee", dt.date(1980, 1, 1)), ("m2", "Anna", "Lee", dt.date(1980, 1, 1))],
                                   "mpi_id string, first_name string, last_name string, dob date")
    got = matching.match_candidates(people)
    assert [r.match_method for r in got.collect()] == ["SIMILAR"]
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()


ENCOUNTERS = ("mpi_id string, encounter_id string, source_system string, encounter_class string, admit_ts timestamp, discharge_ts timestamp, "
              "facility_id string")


def made_encounters(n, seed):
    rnd = random.Random(seed)
    start = lambda: dt.datetime(2024, 1, 1) + rnd.randrange(0, 60 * 24) * dt.timedelta(hours=1)
    rows = []
    for i in range(n):
        begin = start()
        end = rnd.choice([None, begin + rnd.randrange(-30, 200) * dt.timedelta(hours=1)])
        rows.append((rnd.choice(["p", "q", None]), rnd.choice([f"e{i % 9}", "", None]), rnd.choice(["HL7", "CSV"]),
                     rnd.choice([" ip", "I", "inpatient", "EMERGENCY", None]), rnd.choice([begin, begin, None]), end, rnd.choice(["F", "G", " ", None])))
    return rows


def test_census_equals_one_row_per_day(spark):
    rows = made_encounters(150, 3) + [("p", "long", "HL7", "I", dt.datetime(1970, 5, 5), dt.datetime(2020, 5, 5), "H")]
    stays = collections.defaultdict(lambda: [[], []])
    for mpi, enc, source, kind, begin, end, facility in rows:
        if (kind or "").strip().upper() in ("I", "IP", "INPATIENT") and begin and (facility or "").strip():
            stay = stays[source, facility, mpi, enc, None if (enc or "").strip() else begin]
            stay[0].append(begin)
            stay[1] += [end] if end else []
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for (_, facility, *_), (begins, ends) in stays.items():
        first, last = min(begins), max(ends, default=None)
        discharged = last is not None and last >= first
        counts[facility, first.date()][1] += 1
        if discharged:
            counts[facility, last.date()][2] += 1
        for k in range(((last if discharged else first).date() - first.date()).days + 1):
            counts[facility, first.date() + k * DAY][0] += 1
    got = {(r.facility_id, r.day): [r.present, r.admitted, r.discharged] for r in census.facility_daily_census(spark.createDataFrame(rows, ENCOUNTERS)).collect()}
    assert got == dict(counts)
    assert census.inpatient_stays(spark.createDataFrame(rows, ENCOUNTERS)).where("facility_id = 'H'").count() == 1


def test_research_rows_tell_no_id_and_no_true_date(spark):
    enc = spark.createDataFrame(made_encounters(80, 5), ENCOUNTERS)
    patients = spark.createDataFrame([("p", dt.date(1990, 2, 29 - 1)), ("q", dt.date(1901, 1, 1))], "mpi_id string, dob date")
    rows = [r for r in enc.collect() if r.mpi_id and r.admit_ts]
    a, again, b = (research.research_encounters(enc, patients, secret).collect() for secret in ("one", "one", "two"))
    assert sorted(map(str, a)) == sorted(map(str, again)) and len(a) == len(rows)
    tokens = {r.patient_token for r in a}
    assert len(tokens) == 2 and not tokens & {r.patient_token for r in b} and not {"p", "q"} & {v for r in a for v in r}
    fixed = lambda rows: sorted(str((r.stay_minutes, r.age, r.encounter_class, r.source_system)) for r in rows)
    assert fixed(a) == fixed(b) and {r.age for r in a} <= {33, 34, 90}
    # The days between a patient's encounters stay, the dates don't.
    for mpi in "pq":
        true = sorted(r.admit_ts for r in rows if r.mpi_id == mpi)
        shifted = next(s for t in tokens if len(s := sorted(r.admit_shifted for r in a if r.patient_token == t)) == len(true) and s[-1] - s[0] == true[-1] - true[0])
        moved = {x - y for x, y in zip(true, shifted)}
        assert len(moved) == 1 and DAY <= min(moved) <= 365 * DAY and min(moved) % DAY == dt.timedelta(0)
    with pytest.raises(ValueError):
        research.research_encounters(enc, patients, "")


SILVER = "source_system string, patient_id string, encounter_id string, admit_ts timestamp_ntz, discharge_ts timestamp_ntz, encounter_class string"


def made_stays(n, seed):
    """Patients who come back often and patients who hardly do."""
    rnd, rows = random.Random(seed), []
    for p in range(n):
        t = dt.datetime(2020, 1, 1) + rnd.random() * 200 * DAY
        while t < dt.datetime(2024, 1, 1):
            stay = rnd.random() * 5 * DAY
            rows.append(("CSV", f"p{p}", f"e{len(rows)}", t, t + stay, "INPATIENT"))
            t += stay + rnd.expovariate(1) * (8 if p % 12 == 0 else 400) * DAY
    return rows


def test_risk_ranks_later_discharges_by_earlier_facts(spark):
    rows = made_stays(120, 4)

    def score(rows):
        enc = spark.createDataFrame(rows, SILVER)
        return risk.readmission_risk(readmission.fact_readmission(enc), enc)

    got = score(rows).collect()
    times = sorted(r.discharge_ts for r in got)
    cut = times[-(-len(times) * 4 // 5) - 1]
    assert len(got) == len(rows) and all(r.holdout == (r.discharge_ts > cut) and 0 <= r.risk <= 1 for r in got)
    yes, no = ([r.risk for r in got if r.holdout and r.readmitted_in_30days_flag == flag] for flag in (1, 0))
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) / len(yes) / len(no) > 0.7
    assert {r.risk for r in score(rows[:1]).collect()} == {0.5} and score([]).count() == 0


def test_later_facts_change_no_earlier_fact(spark):
    rows = made_stays(20, 6)
    some = dt.datetime(2022, 1, 1)

    def facts(rows):
        enc = spark.createDataFrame(rows, SILVER)
        found = risk.known_at_discharge(readmission.fact_readmission(enc), enc).collect()
        return {r.encounter_id: r.facts for r in found if r.discharge_ts < some}

    assert facts(rows) == facts([r for r in rows if r[4] < some]) != {}


def test_time_at_share_is_exact(spark):
    rnd = random.Random(1)
    times = [dt.datetime(2024, 1, rnd.randrange(1, 4), rnd.randrange(3), rnd.randrange(2), rnd.randrange(60), rnd.randrange(9)) for _ in range(211)]
    frame = spark.createDataFrame([(t,) for t in times + [None]], "t timestamp_ntz")
    for share in (0.1, 0.5, 0.8, 1.0):
        at = risk.time_at_share(frame, "t", share)
        assert at.replace(tzinfo=None) == next(t for t in sorted(times) if sum(x <= t for x in times) >= share * len(times))
