"""Replaces personal data in text by made-up values of the same kind."""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.common import checkpointed, col

#: Given names by script and gender.
GIVEN = {
    ("latin", "f"): "Mary Anna Maria Laura Sarah Emma Julia Elena Sophie Claire Ingrid Lucia Carmen Marta Alice Helen Nina Paula Ruth Eva".split(),
    ("latin", "m"): "James John Peter Paul Thomas Robert David Carlos Jean Pierre Hans Karl Miguel Pablo Henry Oscar Victor Hugo Felix Simon".split(),
    ("cyrillic", "f"): "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Юлия Вера".split(),
    ("cyrillic", "m"): "Иван Пётр Алексей Дмитрий Сергей Андрей Николай Михаил Павел Юрий".split(),
}
#: Syllables of made-up surnames and addresses.
SYLLABLES = {"latin": "ba be bo da de do fa fe ga ge ka ke la le lo ma me mo na ne no pa ra re ro sa se ta te va ve zo".split(),
             "cyrillic": "ба бе во га да де до жа за ка ко ла ле ма ми на не по ра ро са се та те".split()}
#: More given names to find, by gender. Surrogates are not drawn from them.
KNOWN = {
    "f": """Jane Jean Ellen Louise Lynn Kate Mae Alice Helen Ruth Rose Jennifer Patricia Linda Elizabeth Barbara Susan Jessica Karen Lisa Nancy Betty Sandra Margaret Ashley Kimberly Emily Donna
    Michelle Carol Amanda Melissa Deborah Stephanie Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha
    Katherine Catherine Christine Debra Rachel Carolyn Janet Olivia Heather Diane Julie Joyce Victoria Kelly Christina Joan Evelyn Judith
    Andrea Hannah Megan Cheryl Jacqueline Martha Teresa Gloria Ann Anne Sara Madison Janice Kathryn Abigail Sophia Isabella Charlotte
    Amelia Chloe Zoe Lucy Grace Ella Katja Monika Petra Sabine Ursula Renate Heike Gisela Birgit Claudia Anja Silke Ute Katrin Greta
    Lena Lea Marie Nathalie Isabelle Sylvie Monique Camille Manon Juliette Amandine Aurélie Céline Hélène Chantal Valérie Françoise
    Isabel Pilar Dolores Ana Cristina Lucía María Sofía Paula Rosa Mercedes Beatriz Inés Raquel Francesca Giulia Chiara Fatima Aisha
    Priya Anjali Mei Yuki Sakura Aiko Екатерина Анастасия Дарья Людмила Галина Надежда Любовь Ксения""".split(),
    "m": """Michael William Richard Joseph Christopher Charles Daniel Matthew Anthony Mark Donald Steven Andrew Joshua Kenneth Kevin Brian
    Timothy Ronald Jason George Edward Jeffrey Ryan Jacob Nicholas Gary Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin
    Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis Jerry Tyler Aaron Jose Adam Nathan Douglas Zachary Kyle Noah Ethan
    Liam Lucas Oliver Harry Charlie Leo Max Jürgen Wolfgang Klaus Günther Uwe Dieter Stefan Andreas Markus Jörg Matthias Tobias Florian
    Lukas Jonas Michel Philippe Alain Bernard Jacques François Nicolas Julien Guillaume Antoine Laurent Olivier Luc Louis Étienne
    José Juan Luis Antonio Manuel Francisco Javier Alejandro Fernando Sergio Diego Rafael Andrés Jorge Giovanni Marco Luca Matteo
    Mohammed Muhammad Ahmed Ali Omar Hassan Ibrahim Raj Rahul Amit Arjun Wei Ming Jun Hiroshi Kenji Takeshi Владимир Александр
    Максим Виктор Борис Игорь Олег Роман""".split(),
}
_GENDER = {name.lower(): ("cyrillic" if "а" <= name[-1] <= "я" else "latin", gender) for gender, names in KNOWN.items() for name in names}
_GENDER |= {name.lower(): key for key, names in GIVEN.items() for name in names}
_NAMES = {n for names in (*GIVEN.values(), *KNOWN.values()) for name in names for n in (name, name.upper())}

#: What may stand before the @ of an address, read backwards, and behind it.
LOCAL, DOMAIN = re.compile(r"\w[\w.+-]*"), re.compile(r"\w[\w-]*(?:\.\w[\w-]*)+")
NUMBER = re.compile(r"(?<![\w.+])(?:(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?!\.?\d)|(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)"
                    r"|(?P<phone>(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]\d{4}|\+\d{8,15}"
                    r"|\+\d{1,3}(?:[ .-]?\(?\d{1,5}\)?){1,2}(?:[ .-]\d{2,8}){1,4}|0[1-9]\d{0,3}(?P<gap>[ .-])\d{2,8}(?:(?P=gap)\d{2,8}){0,3})(?!\d)|(?P<ssn>\d{3}-\d{2}-\d{4})(?!\d))")
_UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper())
#: Between the parts of a name: a blank or a line break.
GAP = r"(?:\x20|\x20?\r?\n\x20?)"
FAMILY = rf"[{_UPPER}](?:[^\W\d_]|['’-](?!s\b|S\b)(?=[^\W\d_]))+"
PERSON = re.compile(rf"([{_UPPER}](?<!\w\w)[^\W\d_]+){GAP}(?:[{_UPPER}]\.{GAP})?({FAMILY})(?!\w)")
#: The surname behind a second given name.
BEHIND = re.compile(rf"\x20({FAMILY})(?!\w)")
#: Surname first, alone on a line or in a list.
LISTED = re.compile(rf"(?:(?<=[\n;:(\t])|(?<=[;:]\x20)|\A)({FAMILY}),\x20([{_UPPER}][^\W\d_]+)(?=\x20?(?:[\n;)\t]|\Z))")
#: Words that begin a line behind a given name, but no surname.
NO_SURNAMES = frozenset("The This That These In On At And But He She It They We You His Her Der Die Das Und Er Sie Es Le La Les Il Elle Et El Los Las Y".split())
#: A title or label that tells a name behind it, whatever the given name.
TITLED = re.compile(rf"(?<!\w)(?:(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.?\x20|(?:Name|Patient|Author|Contact|Nom|Nombre|Autor|Auteur):\x20?)"
                    rf"([{_UPPER}][^\W\d_]+ {FAMILY})(?!\w)")


def entities(text: str | None) -> list[tuple[int, int, str, str]]:
    """``(start, end, kind, value)`` of the personal data in a text, in order and disjoint.

    ``value`` is the same for all ways to write one entity: digits for numbers, lower case for
    addresses and names. Kinds are email, ip, card, phone, ssn, and name: a surname behind a known given
    name (with a second one or an initial between them, or in front with a comma), or behind any that follows a
    title or label. A surname alone stands for the person named in full in the same text.
    """
    text, found = text or "", []
    at, last = text.find("@"), 0
    while at >= 0:
        # From the sign outwards, so that a long run without blanks is read once.
        before, behind = LOCAL.match(text[last:at][::-1]), DOMAIN.match(text, at + 1)
        last = at + 1
        if before and behind:
            start, last = at - before.end(), behind.end()
            found.append((start, last, "email", text[start:last].lower()))
        at = text.find("@", last)
    for m in NUMBER.finditer(text):
        # Shorter runs of groups are dates and the like, longer ones are no phone numbers.
        if m.lastgroup == "phone" and not (8 if m[0][0] == "+" else 9) <= sum(map(str.isdigit, m[0])) <= 15:
            continue
        if m.lastgroup == "card" and re.match(r"97[89]\d{10}\Z", m[0]):  # the number of a book
            continue
        if m.lastgroup != "ip" or all(int(x) < 256 for x in m[0].split(".")):
            found.append((*m.span(), m.lastgroup, m[0] if m.lastgroup == "ip" else re.sub(r"\D", "", m[0])))
    name = lambda *parts: " ".join(" ".join(parts).lower().split())
    at = 0
    while m := PERSON.search(text, at):
        at = m.end(1)
        if m[1] in _NAMES and not ("\n" in m[0] and m[2] in NO_SURNAMES):
            more = BEHIND.match(text, m.end()) if m[2] in _NAMES else None
            at = (more or m).end()
            found.append((m.start(), at, "name", name(text[m.start():at])))
    found += [(*m.span(1), "name", name(m[1])) for m in TITLED.finditer(text)]
    found += [(*m.span(), "name", name(m[2], m[1])) for m in LISTED.finditer(text) if m[2] in _NAMES]
    return _disjoint(found + _surnames(text, [f for f in _disjoint(found) if f[2] == "name"]))


def _disjoint(found: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """The spans in order; of those that overlap, the first and longest."""
    out: list[tuple[int, int, str, str]] = []
    for span in sorted(found, key=lambda s: (s[0], -s[1])):
        if not out or span[0] >= out[-1][1]:
            out.append(span)
    return out


def _surnames(text: str, people: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """Surnames alone, of people whose full name is in the same text. Of namesakes, the one named last is meant."""
    if not people:
        return []
    family = lambda start, end: text[start:end].split(",")[0] if "," in text[start:end] else text[start:end].split()[-1]
    known = [(start, family(start, end), value) for start, end, _, value in people]
    first: dict[str, str] = {}
    for _, surname, value in known:
        first.setdefault(surname, value)
    pattern = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(first, key=len, reverse=True)))})(?![\w’-])")
    out, meant, k = [], dict(first), 0
    for m in pattern.finditer(text):
        while k < len(known) and known[k][0] <= m.start():
            meant[known[k][1]] = known[k][2]
            k += 1
        out.append((*m.span(), "name", meant[m[0]]))
    return out


def _luhn(digits: str) -> int:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """A made-up value in place of ``value``: the same for the same key and attempt.

    Numbers keep their length, cards also their first digit and whether the check digit is right,
    phone numbers the digits before the last ten. Names keep gender and script. E-mail addresses
    lie in a domain that is reserved for examples, the same for one original domain.
    """
    def draw(what: str) -> int:
        return int.from_bytes(hmac.new(key, f"{kind}|{what}|{attempt}".encode("utf-8", "replace"), hashlib.sha256).digest(), "big")

    def word(n: int, script: str, count: int) -> str:
        parts = SYLLABLES[script]
        return "".join(parts[n // len(parts)**i % len(parts)] for i in range(count))

    n = draw(value)
    if kind == "ip":
        return ".".join(str(1 + (n >> 8 * i) % 254) for i in range(4))
    if kind == "name":
        given, family = value.split(" ", 1)
        other = "cyrillic" if "а" <= given[-1] <= "я" else "latin", "fm"[(n >> 200) % 2]
        script, gender = _GENDER.get(given, other)
        return f"{GIVEN[script, gender][n % len(GIVEN[script, gender])]} {word(n >> 16, script, 3 + attempt).capitalize()}"
    if kind == "email":
        name, domain = value.rsplit("@", 1)
        return f"{word(n, 'latin', 5 + attempt)}.{n % 97}@{word(draw(domain), 'latin', 4)}.example.com"
    keep = 1 if kind == "card" else max(0, len(value) - 10) if kind == "phone" else 0
    digits = value[:keep] + str(n % 10**(len(value) - keep)).zfill(len(value) - keep)
    if kind == "card" and _luhn(value) == 0:
        digits = next(d for d in (digits[:-1] + str(i) for i in range(10)) if _luhn(d) == 0)
    return digits


def written_like(new: str, old: str, kind: str) -> str:
    """``new`` in the layout of ``old``: its separators between digits, its upper case, its order and parts of a name."""
    if kind in ("card", "phone", "ssn"):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in old)
    if kind == "name":
        given, family = new.split(" ", 1)
        gap = re.search(r"\s+", old)
        new = f"{family}, {given}" if "," in old else given + gap[0] + family if gap else family
    return new.upper() if old.isupper() else new


def choose_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, new)``: a surrogate for every distinct entity, no two the same within a kind.

    ``found`` has ``kind`` and ``value``. Every entity draws a surrogate. Those whose draw equals a
    real entity, or one that an entity before them by value or by an earlier round holds, draw again.
    """
    def work(batches: Iterator[pa.RecordBatch], attempt: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = [surrogate(k, v, attempt, key) for k, v in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(new, pa.string())], ["kind", "value", "new"])

    real = checkpointed(found.select("kind", "value").distinct())
    left, chosen, attempt = real, None, 0
    while attempt == 0 or not left.isEmpty():
        drawn = left.mapInArrow(lambda b, n=attempt: work(b, n), "kind string, value string, new string")
        drawn = checkpointed(drawn)
        first = drawn.groupBy("kind", "new").agg(F.min("value").alias("value"))
        taken = real.select("kind", F.col("value").alias("new"))
        if chosen is not None:
            taken = taken.union(chosen.select("kind", "new"))
        good = first.join(taken, [first["kind"] == taken["kind"], F.lower(first["new"]) == F.lower(taken["new"])], "left_anti")
        good = good.select("kind", "value", "new")
        chosen = checkpointed(good if chosen is None else chosen.union(good))
        left, attempt = checkpointed(real.join(chosen, ["kind", "value"], "left_anti")), attempt + 1
    return chosen


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced by surrogates; other columns stay.

    One entity gets the same surrogate wherever and however it is written, different entities
    different ones, and without ``key`` no surrogate leads back. Null and empty texts stay as they are.
    Repeated rows are treated alike; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, k, v) for i, t in enumerate(batch.column(2)) for k, v in sorted({e[2:] for e in entities(t.as_py())})]
            at, kinds, values = zip(*rows) if rows else ((), (), ())
            at = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array(kinds, pa.string()),
                                              pa.array(values, pa.string())], ["doc_id", "mark", "kind", "value"])

    text = col(docs, "text")
    rows = docs.select(col(docs, "doc_id").alias("doc_id"), F.xxhash64(text).alias("mark"), text.alias("text"))
    found = checkpointed(rows.mapInArrow(find, f"doc_id {kind}, mark bigint, kind string, value string").distinct())
    new = found.join(choose_surrogates(found, key), ["kind", "value"])
    new = checkpointed(new.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("kind", "value", "new")).alias("new")))
    joined = docs.join(new.hint("merge"), col(docs, "doc_id").eqNullSafe(new["doc_id"]) & (F.xxhash64(text) == new["mark"]), "left")

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, new: pd.Series) -> pd.Series:
        def one(text: str | None, pairs) -> str | None:
            if pairs is None:
                return text
            by, out, at = {(p["kind"], p["value"]): p["new"] for p in pairs}, [], 0
            for start, end, kind, value in entities(text):
                out += [text[at:start], written_like(by[kind, value], text[start:end], kind)]
                at = end
            return "".join([*out, text[at:]])

        return pd.Series([one(t, p) for t, p in zip(texts, new)], dtype=object)

    return joined.select(*(replaced(text, new["new"]).alias(c) if c == "text" else col(docs, c) for c in docs.columns))
