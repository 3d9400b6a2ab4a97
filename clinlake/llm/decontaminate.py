"""Finds benchmark texts inside documents by greedy string tiling."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.common import checkpointed, col

#: Matches of fewer words are chance.
LEAST_MATCH = 5
#: Share of a benchmark text's words that must be found.
LEAST_COVERAGE = 0.8
#: Benchmark characters that are sent to the tasks at once; a larger benchmark takes several passes.
BLOCK_CHARS = 16_000_000
#: Distinct texts with a match up to which their hashes, of 16 bytes each, are sent to all tasks.
MOST_SENT = 1_000_000
#: Base and modulus of the rolling hash.
BASE, PRIME = 1_000_003, (1 << 61) - 1


def words(text: str | None) -> list[str]:
    """Words of a text: lower case, divided at white space."""
    return (text or "").lower().split()


def _windows(tokens: list[int], free: list[bool], size: int) -> Iterator[tuple[int, int]]:
    """Start and rolling hash of each window of ``size`` unmarked tokens."""
    top, value, run = pow(BASE, size, PRIME), 0, 0
    for i, token in enumerate(tokens):
        if not free[i]:
            value = run = 0
            continue
        value, run = (value * BASE + token) % PRIME, run + 1
        if run > size:
            value = (value - tokens[i - size] * top) % PRIME
        if run >= size:
            yield i - size + 1, value


def tiles(item: list[int], doc: list[int], least: int = LEAST_MATCH) -> list[tuple[int, int, int]]:
    """Greedy string tiling: ``(start in item, start in doc, length)`` of disjoint equal runs.

    The longest runs of unmarked tokens that both lists share are marked, again and again,
    until none has ``least`` tokens (Wise, "Running Karp-Rabin Matching and Greedy String
    Tiling"). Lengths go from long to short: the item's windows of a length are kept in a
    table by their rolling hash, the document's are looked up and compared. As a run may stand
    anywhere, passages in another order are found too. Of equally long runs the first in the
    item, then in the document, is marked. Tokens below zero match nothing.
    """
    free_item, free_doc, found = [t >= 0 for t in item], [t >= 0 for t in doc], []
    size = min(len(item), max(map(len, "".join(" x"[f] for f in free_doc).split()), default=0))
    while size >= least:
        table: dict[int, list[int]] = defaultdict(list)
        for start, value in _windows(item, free_item, size):
            table[value].append(start)
        if not table:
            size = min(size - 1, max(map(len, "".join(" x"[f] for f in free_item).split()), default=0))
            continue
        for a, b in sorted((a, b) for b, value in _windows(doc, free_doc, size) for a in table.get(value, ())):
            if item[a:a + size] == doc[b:b + size] and all(free_item[a:a + size]) and all(free_doc[b:b + size]):
                free_item[a:a + size] = free_doc[b:b + size] = [False] * size
                found.append((a, b, size))
        size -= 1
    return found


class _Seeds:
    """All runs of ``least`` words of a block of benchmark texts, by a hash of their word numbers."""

    def __init__(self, items: list[tuple[object, str]], least: int):
        self.least, self.numbers = least, {}
        self.ids = [i for i, _ in items]
        self.items = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(t)] for _, t in items]
        runs = [self.codes(np.array(x, np.uint64)) for x in self.items]
        codes = np.concatenate([np.empty(0, np.uint64), *runs])
        order = np.argsort(codes, kind="stable")
        self.sorted = codes[order]
        self.item = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.start = np.concatenate([np.empty(0, int), *(np.arange(len(r)) for r in runs)])[order]

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        n = max(0, len(tokens) - self.least + 1)
        out = np.zeros(n, np.uint64)
        for i in range(self.least):
            out = out * np.uint64(BASE) + tokens[i:i + n]
        return out

    def found(self, text: str | None, coverage: float) -> Iterator[tuple]:
        """``(item, share of its words, tiles)`` for each item with enough of it in the text."""
        tokens = np.fromiter((self.numbers.get(w, 0) for w in words(text)), np.uint64)
        codes = self.codes(tokens)
        lo = np.searchsorted(self.sorted, codes)
        at = np.flatnonzero(self.sorted[np.minimum(lo, len(self.sorted) - 1)] == codes) if len(self.sorted) else lo[:0]
        if not len(at):
            return
        lo, hi = lo[at], np.searchsorted(self.sorted, codes[at], "right")
        hits = defaultdict(lambda: (set(), set()))
        for place, a, b in zip(at.tolist(), lo.tolist(), hi.tolist()):
            for k in range(a, b):
                starts, places = hits[int(self.item[k])]
                starts.add(int(self.start[k]))
                places.add(place)
        for k, (starts, places) in sorted(hits.items()):
            item = self.items[k]
            # No tiling covers more of the item than its seeds do together.
            if len({s + i for s in starts for i in range(self.least)}) < coverage * len(item):
                continue
            near = sorted({p + i for p in places for i in range(self.least)})
            doc, place, last = [], [], None
            for p in near:
                if last is not None and p != last + 1:
                    doc.append(-1)
                    place.append(-1)
                doc.append(int(tokens[p]) or -1)
                place.append(p)
                last = p
            runs = tiles(item, doc, self.least)
            share = sum(n for *_, n in runs) / len(item)
            if share >= coverage:
                yield self.ids[k], share, [(a, place[b], n) for a, b, n in sorted(runs)]


def _blocks(benchmark: DataFrame) -> Iterable[list[tuple[object, str]]]:
    """The benchmark's texts, at most :data:`BLOCK_CHARS` characters at a time."""
    block, size = [], 0
    for item, text in benchmark.select(col(benchmark, "item_id"), col(benchmark, "text")).where("text is not null").toLocalIterator():
        if block and size + len(text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text)
    yield block


def _marks(text: Column) -> tuple[Column, Column]:
    """Two hashes that tell a text from all others."""
    return F.xxhash64(text).alias("mark"), F.xxhash64(F.lit(1), text).alias("check")


def _matches(docs: DataFrame, benchmark: DataFrame, least: int, coverage: float) -> DataFrame:
    """The columns of :func:`benchmark_matches` and those of :func:`_marks`."""
    spark, out = docs.sparkSession, None
    ids = (docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString())
    schema = (f"doc_id {ids[0]}, mark bigint, check bigint, item_id {ids[1]}, coverage double, "
              "tiles array<struct<item_start:int,doc_start:int,words:int>>")
    text = col(docs, "text")
    rows = docs.select(col(docs, "doc_id").alias("doc_id"), *_marks(text), text.alias("text"))
    item_type = pa.int64() if ids[1] == "bigint" else pa.int32() if ids[1] == "int" else pa.string()
    run_type = pa.list_(pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("words", pa.int32())]))
    for block in _blocks(benchmark):
        sent = spark.sparkContext.broadcast(block)

        def work(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            seeds = _Seeds(sent.value, least)
            for batch in batches:
                got = [(i, *found) for i, text in enumerate(batch.column(3)) for found in seeds.found(text.as_py(), coverage)]
                at, items, shares, runs = zip(*got) if got else ((), (), (), ())
                table = [*(batch.column(i).take(pa.array(at, pa.int64())) for i in range(3)), pa.array(items, item_type), pa.array(shares, pa.float64()),
                         pa.array([[dict(zip(("item_start", "doc_start", "words"), r)) for r in x] for x in runs], run_type)]
                yield pa.RecordBatch.from_arrays(table, ["doc_id", "mark", "check", "item_id", "coverage", "tiles"])

        # Written before the next block is sent, so tasks never hold more than one.
        part = checkpointed(rows.mapInArrow(work, schema))
        sent.destroy()
        out = part if out is None else out.union(part)
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_MATCH,
                      coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Documents that hold a benchmark text, whole or with its passages in another order.

    Returns ``(doc_id, item_id, coverage, tiles)`` for each pair of a document and a benchmark
    text (``item_id``, ``text``) of which at least ``coverage`` of the words lie in runs of
    ``least`` words or more that the document shares; ``tiles`` lists these runs with their
    start in both and their length, in words. Documents without a match have no row.

    Documents are read where they lie, once per block of the benchmark, and never shuffled.
    Null and empty texts and benchmark texts under ``least`` words match nothing. Repeated rows
    on either side give repeated rows. Without documents or benchmark the result is empty.
    """
    return _matches(docs, benchmark, least, coverage).drop("mark", "check")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, least: int = LEAST_MATCH,
                      coverage: float = LEAST_COVERAGE) -> DataFrame:
    """``docs`` without the rows that :func:`benchmark_matches` finds.

    Texts found are known by their hashes. Documents are only shuffled if over :data:`MOST_SENT`
    different texts hold a benchmark text.
    """
    found = checkpointed(_matches(docs, benchmark, least, coverage).select("mark", "check").distinct())
    mark, check = _marks(col(docs, "text"))
    found = F.broadcast(found) if found.count() <= MOST_SENT else found.hint("merge")
    return docs.join(found, (mark == found["mark"]) & (check == found["check"]), "left_anti")
