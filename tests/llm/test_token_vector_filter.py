"""Token counts, vector codes and the filter audit against plain computations on small rows.

All texts and vectors are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from clinlake.llm import filter_audit, token_counts, vector_codes

DOCS = "doc_id long, text string, source string, mask string, n string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def mixed_texts(n, seed=3):
    rnd = random.Random(seed)
    bits = ["a", "e", "the", " the", "ing", "ll", "re", "s", "'", "'s", "'ll", "''", " ", "  ", "\n", "\t", " ", "1", "23", "é", "漢", "😀", "...", "!", "\x1c"]
    return ["".join(rnd.choices(bits, k=rnd.randrange(40))) for _ in range(n)]


def test_token_counts_equal_the_tokenizer(spark, tokenizer):
    texts = [*mixed_texts(600), None, "", " \n", "word " * 40_000, "x" * 5_000, " " * 5_000 + "a", "a <|endoftext|> b<|endoftext|>", "<|endoftext|>", "a", "a"]
    rows = [(i, t, "s", "m", "n") for i, t in enumerate(texts)]
    library = Tokenizer.from_file(tokenizer)
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in rows}
    frame = spark.createDataFrame(rows, DOCS)
    got = token_counts.count_tokens(frame, tokenizer, limit=100).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == expected and len(got) == len(rows)
    assert all(r.over_limit == (r.n_tokens > 100) for r in got)
    assert token_counts.count_tokens(frame.limit(0), tokenizer).count() == 0


def test_bounded_states_and_cut_texts_count_alike(tokenizer, monkeypatch):
    library = Tokenizer.from_file(tokenizer)
    with open(tokenizer, "rb") as file:
        transducer = token_counts.compiled(file.read(), token_counts.character_kinds(library).tobytes())
    texts = mixed_texts(200, seed=4) + ["some words of a longer text, cut at blanks " * 50]
    monkeypatch.setattr(token_counts, "STATES", 300)  # far fewer than these texts need
    monkeypatch.setattr(token_counts, "BLOCK_BYTES", 64)
    counts = np.zeros(len(texts), int)
    for places, parts in token_counts._blocks(texts, re.compile("(?!)")):
        np.add.at(counts, places, transducer.count(parts))
    assert counts.tolist() == [len(library.encode(t).ids) for t in texts]


def plain_codes(rows):
    """Codes, errors and codebooks by comparing every part with every entry."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    points = np.floor(np.array([r[1] for r in rows]) * 4096).astype(np.int64).reshape(len(rows), 8, -1)
    books = points[:16].swapaxes(0, 1).copy()
    for last in [False] * 6 + [True]:
        far = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = far.argmin(axis=2)
        for p, c in itertools.product(range(8), range(books.shape[1])):
            if not last and (mine := codes[:, p] == c).any():
                books[p, c] = points[mine, p].sum(axis=0) // mine.sum()
    errors, labels = far.min(axis=2).sum(axis=1).tolist(), collections.Counter()
    for r, e in zip(rows, errors):
        labels[r[2]] += e
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return sorted((r[0], "".join(f"{c:02x}" for c in code), e, labels[r[2]], digest) for r, code, e in zip(rows, codes.tolist(), errors))


@pytest.mark.parametrize("n", [0, 1, 9, 700])
def test_codes_equal_plain_lloyd(spark, n):
    rnd = random.Random(n)
    centres = [[rnd.uniform(-1, 1) for _ in range(16)] for _ in range(9)]
    # Clusters of many widths, whole groups of equal vectors, ties, and vectors that can't be coded.
    rows = [(i, [x + rnd.gauss(0, (0, 1e-3, 0.2)[i % 3]) for x in rnd.choice(centres)], rnd.choice([1, 2, None])) for i in range(n)]
    rows += [(n + 1, None, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, [None] * 16, 2), (n + 4, [float("inf")] * 16, None)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, code string")
    assert sorted(map(tuple, vector_codes.compress(frame).collect())) == (plain_codes(rows) if n else [])


def test_trees_cover_their_points():
    points = np.random.default_rng(5).integers(-500, 500, (400, 3))
    order, levels = vector_codes.cover_trees(points, 2)
    assert sorted(order.tolist()) == list(range(400)) and set(order[:200]) == set(range(200))
    for (starts, radii), (finer, _) in zip(levels, levels[1:]):
        assert set(starts) <= set(finer)
        for a, b, r in zip(starts, np.append(starts, 400)[1:], radii):
            assert np.sqrt(((points[order[a:b]] - points[order[a]]) ** 2).sum(axis=1)).max() <= r + 1e-9


def test_orders_differ_by_one_swap():
    orders = list(filter_audit.neighbour_orders("ABCDE"))
    assert {o for o, _ in orders} == set(map("".join, itertools.permutations("ABCDE"))) and len(orders) == 120
    for (a, _), (b, k) in zip(orders, orders[1:]):
        assert b == a[:k] + a[k + 1] + a[k] + a[k + 2:]


def test_audit_equals_running_the_filters(spark):
    rnd = random.Random(8)
    words = ["word", "other", "THIRD", "#4", "x", "five", "six"]
    texts = [" ".join(rnd.choices(words[:rnd.randrange(1, 8)], k=rnd.choice([3, 60]))) for _ in range(40)] + [" ".join(f"w{i}" for i in range(60)), None, "", "\n"]
    docs = [(i, rnd.choice(texts), rnd.choice(["a", "b", None, ""])) for i in range(150)] + [(7, texts[0], "a"), (None, texts[0], "a"), (None, texts[0], "b")]
    docs += [docs[3]] * 2
    labels = [(i, rnd.choice([0, 1, None]), rnd.choice([0, 1])) for i in range(0, 150, 2)] + [(None, 1, 1)]
    smallest, parts, expected = {}, collections.defaultdict(list), []
    for i, t, _ in docs:
        if i is not None:
            smallest[t or ""] = min(i, smallest.get(t or "", i))
    marked = {i: (q == 1, x == 1) for i, q, x in labels if i is not None}
    for i, t, s in docs:
        t = t or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                 "D": bool(re.search("[#$%&*|]", t)), "E": i is not None and smallest[t] < i}
        parts[s or ""].append((fails, *marked.get(i, (False, False))))
    for part, members in parts.items():
        rows, ever = [], collections.Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                out, left = [m for m in left if m[0][name]], [m for m in left if not m[0][name]]
                ever[name] += len(out)
                only = sum(m[0][name] and sum(m[0].values()) == 1 for m in members)
                rows.append((name, (part, order, step, len(left), len(out), sum(m[0][name] for m in members) - len(out), only,
                                    sum(m[1] for m in out), sum(m[2] for m in out))))
        expected += [(*row, ever[name]) for name, row in rows]
    frame = spark.createDataFrame([(*d, "m", "n") for d in docs], DOCS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, filter_audit.audit_filters(frame, marks).collect())) == sorted(expected)
    assert filter_audit.audit_filters(frame.limit(0), marks).count() == 0
