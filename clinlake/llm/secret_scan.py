"""Finds credentials in text: fixed patterns, and values in credential contexts that are costly to guess."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from clinlake.llm.common import col

#: Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Names that announce a credential, and the value behind them up to white space or the closing quote.
CONTEXT = re.compile(r"""(?:(?<!com)(?<!by)(?<!tres)(?<!sur)(?<!over)(?<!under)pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret)[_-]?key|auth)"""
                     r"""["']?\x20*(?::=|=>|[:=])\x20*(?:"([^"\n]{4,})"|'([^'\n]{4,})'|([^\s"',;<>]{4,}))""", re.I | re.A)
#: Values that take at least ten to this power guesses count as secrets.
LEAST_MAGNITUDE = 8.0

#: Frequent passwords and parts of passwords, the most frequent first.
WORDS = """password qwerty admin letmein welcome monkey dragon master login princess football baseball sunshine iloveyou
shadow superman michael batman trustno trust hello freedom whatever starwars secret summer winter spring autumn
flower charlie jordan hunter ranger buster soccer hockey killer george andrew jessica pepper daniel access thunder
ginger test guest user root pass changeme default example placeholder sample dummy none null true false your here
the and you love money computer internet service server database token key value string mypassword""".split()
#: Rows of a keyboard; a walk follows one of them either way.
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "1qaz", "2wsx", "3edc", "4rfv", "5tgb", "6yhn", "7ujm", "abcdefghijklmnopqrstuvwxyz")
#: Letters that digits and signs stand for.
LEET = str.maketrans("4@310$57", "aaeiosst")

_RANK = {w: i + 1 for i, w in enumerate(WORDS)}
_LONGEST = 20
_WALKS = [w for row in KEYBOARD for w in (row, row[::-1])]
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def _alphabet(part: str) -> int:
    return (10 * any("0" <= c <= "9" for c in part) + 26 * any("a" <= c <= "z" for c in part) + 26 * any("A" <= c <= "Z" for c in part)
            + 33 * any(not c.isalnum() and c < "\x7f" for c in part) + 100 * any(c > "\x7f" for c in part)) or 1


def ordinary_words(*paths: str) -> dict[str, int]:
    """Ordinary words with their ranks, from byte-pair rank files: tokens that are a whole word of three letters or more.

    Byte pairs are merged by frequency, so a token's rank stands for how frequent its word is.
    """
    words: dict[str, int] = {}
    for path in paths:
        with open(path, "rb") as file:
            for token, rank in map(bytes.split, file):
                word = base64.b64decode(token).decode("utf-8", "replace")
                if word[0] == " " and word[1:].isalpha() and 4 <= len(word) <= _LONGEST + 1:
                    word = word[1:].lower()
                    words[word] = min(int(rank) + 1, words.get(word, int(rank) + 1))
    return words


def guess_magnitude(value: str, words: dict[str, int] | None = None) -> float:
    """Power of ten of the guesses that the cheapest description of ``value`` takes.

    A dynamic program over positions keeps the least cost of each prefix. A segment may be a
    known word (also capitalised or with signs for letters), a date, a repeated block, a keyboard or alphabet
    walk, or brute force over the kinds of characters in the value; each further segment costs a
    factor for where it is cut. Known words are :data:`WORDS` and ``words`` with their ranks.
    """
    words = words or {}
    plain, n = value.lower().translate(LEET), len(value)
    lower, each = value.lower(), math.log10(_alphabet(value))
    best = [0.0] + [math.inf] * n
    until = [0] * 9  # per size, where the characters stop being those one block further on
    for a in range(n):
        cut = best[a] + (0.3 if a else 0.0)
        steps = {a + 1: best[a] + each}
        for b in range(a + 3, min(n, a + _LONGEST) + 1):
            if rank := _RANK.get(lower[a:b]) or _RANK.get(plain[a:b]) or words.get(lower[a:b]):
                changed = (value[a:b] != lower[a:b]) + (plain[a:b] != lower[a:b])
                steps[b] = min(steps.get(b, math.inf), cut + math.log10(rank + 1) + 0.5 * changed)
        if date := _DATE.match(value, a):
            steps[date.end()] = min(steps.get(date.end(), math.inf), cut + math.log10(365 * 120 if date.end() - a > 4 else 120))
        for walk in _WALKS:
            at, b = walk.find(lower[a]), a
            while 0 <= at < len(walk) and b < n and lower[b] == walk[at]:
                at, b = at + 1, b + 1
                if b - a >= 3:
                    steps[b] = min(steps.get(b, math.inf), cut + math.log10(40 * (b - a)))
        for size in range(1, min(8, (n - a) // 2) + 1):
            until[size] = max(until[size], a)
            while until[size] + size < n and value[until[size]] == value[until[size] + size]:
                until[size] += 1
            b = a + size * (1 + (until[size] - a) // size)
            if b - a >= max(3, 2 * size):
                steps[b] = min(steps.get(b, math.inf), cut + size * each + math.log10((b - a) // size))
        for b, cost in steps.items():
            best[b] = min(best[b], cost)
    return best[n]


def secret_spans(text: str | None, least: float = LEAST_MAGNITUDE, words: dict[str, int] | None = None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all credentials in a text, by start, then kind as in :data:`KINDS`.

    ``assign``, ``access`` and ``hex`` are the fixed patterns. ``guess`` is a value behind a
    credential's name whose :func:`guess_magnitude` is at least ``least``.
    """
    text = text or ""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    found += [("guess", *m.span(m.lastindex)) for m in CONTEXT.finditer(text) if guess_magnitude(m[m.lastindex], words) >= least]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame, least: float = LEAST_MAGNITUDE, words: dict[str, int] | None = None) -> DataFrame:
    """The credentials in every document's text; ``words`` are :func:`ordinary_words`, which are easy to guess.

    Returns, per row of ``docs``: ``doc_id``, the counts ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_guess``, ``base_sha256`` (digest of the fixed patterns' spans as text) and ``spans``, all
    spans as ``kind:start:end``, comma-joined, in code points. Null and empty texts have none.
    Repeated rows are scanned alike; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [secret_spans(t.as_py(), least, words) for t in batch.column(1)]
            counts = [pa.array([sum(s[0] == k for s in spans) for spans in found], pa.int64()) for k in KINDS]
            base = [joined([s for s in spans if s[0] != "guess"]) for spans in found]
            digests = pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), *counts, digests, pa.array(map(joined, found), pa.string())], ["doc_id", *names])

    rows = docs.select(col(docs, "doc_id").alias("doc_id"), col(docs, "text").alias("text"))
    return rows.mapInArrow(work, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names[:4]) + ", base_sha256 string, spans string")
