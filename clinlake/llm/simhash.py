"""Near-duplicate documents by SimHash, joined over binary tries of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.common import checkpointed, col
from clinlake.llm.components import components

#: Shingles whose hash bits are counted at once, so a text of any length needs little memory.
SHINGLES_AT_ONCE = 1 << 16
#: Node pairs of a trie that are followed at once.
PAIRS_AT_ONCE = 1 << 19
#: Fingerprints of one bucket that meet in one task; a larger bucket is divided by further bits.
BUCKET_ROWS = 2048
#: Free bits from which on a bucket is not divided again: it can't hold more than 1,024 fingerprints.
LEAST_BITS = 10


def fingerprint(text: bytes | None, width: int = 3) -> int:
    """64-bit SimHash of a UTF-8 text: a bit is set if over half the shingle hashes have it."""
    words = (text or b"").lower().split()  # on bytes, both mean ASCII only
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(1, len(words) - width + 1)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``(doc_id, code)`` per document: its :func:`fingerprint` as a signed long."""
    kind = docs.schema["doc_id"].dataType

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes)], ["doc_id", "code"])

    rows = docs.select(col(docs, "doc_id"), col(docs, "text").cast("binary").alias("text"))
    return rows.mapInArrow(work, f"doc_id {kind.simpleString()}, code bigint")


def trie_pairs(codes: np.ndarray, groups: np.ndarray, bits: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within a group whose codes differ in at most ``budget`` bits.

    ``codes`` (unsigned) are distinct within a group and sorted by group, then value;
    codes of one group agree above their lowest ``bits``. ``groups`` holds the position
    where each group starts, and at last the number of codes. A node of the binary trie
    over a group is then a range of positions. The walk starts with each root paired
    with itself, goes down both nodes of a pair together, adds one to the pair's distance
    where the two turn different ways, and drops it once that exceeds the budget.
    """
    lo, hi = groups[:-1], groups[1:]
    full = hi - lo > 1
    stack = [(bits - 1, lo[full], hi[full], lo[full], hi[full], np.zeros(full.sum(), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while stack:
        bit, a, az, b, bz, far = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(bit, *(x[half:] for x in (a, az, b, bz, far))), (bit, *(x[:half] for x in (a, az, b, bz, far)))]
            continue
        leaves = (az - a == 1) & (bz - b == 1)
        if leaves.any():
            x, y = a[leaves], b[leaves]
            near = np.bitwise_count(codes[x] ^ codes[y]) <= budget
            yield x[near], y[near]
            a, az, b, bz, far = (v[~leaves] for v in (a, az, b, bz, far))
        if not len(a) or bit < 0:
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm, same = az - (ones[bit][az] - ones[bit][a]), bz - (ones[bit][bz] - ones[bit][b]), a == b
        turns = [(a, am, b, bm, far), (am, az, bm, bz, far), (a, am, bm, bz, far + 1),
                 tuple(v[~same] for v in (am, az, b, bm, far + 1))]
        a, az, b, bz, far = (np.concatenate(v) for v in zip(*turns))
        go = (az > a) & (bz > b) & (far <= budget) & ~((a == b) & (az - a == 1))
        stack.append((bit - 1, *(v[go] for v in (a, az, b, bz, far))))


def _joined(roots: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Union by smallest position: ``roots`` after linking every x with its y."""
    while len(x):
        rx, ry = roots[x], roots[y]
        apart = rx != ry
        x, y, rx, ry = x[apart], y[apart], rx[apart], ry[apart]
        np.minimum.at(roots, np.maximum(rx, ry), np.minimum(rx, ry))
        while (up := roots[roots]).tobytes() != roots.tobytes():
            roots = up
    return roots


def _permuted(budget: int, bits: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Orders of the blocks of ``bits`` bits such that close codes agree on the leading blocks in one of them.

    With ``budget + 2`` blocks, codes that differ in ``budget`` bits agree on two blocks at
    least. Each order is a list of (lowest bit, width) from the top, and the bits left below
    the two leading blocks.
    """
    n = budget + 2
    edges = [bits * i // n for i in range(n + 1)]
    blocks = [(lo, hi - lo) for lo, hi in zip(edges, edges[1:])]
    return [([*lead, *(b for b in blocks if b not in lead)], bits - sum(w for _, w in lead)) for lead in combinations(blocks, 2)]


def _entered(rows: DataFrame, bits: int, budget: int) -> tuple[DataFrame, int]:
    """Each of ``rows`` (``trie``, ``path``, ``code``) in one trie per order of the lowest ``bits`` bits of its path.

    ``lead`` holds the bits that a subtree has in common, ``rest`` the number of those below; the
    greatest ``rest`` is returned too.
    """
    tries, orders = [], _permuted(budget, bits)
    for k, (order, rest) in enumerate(orders):
        value, at = F.col("path").bitwiseAND(F.lit(-(1 << bits) if bits < 64 else 0)), bits
        for low, width in order:
            at -= width
            part = F.shiftrightunsigned("path", low).bitwiseAND(F.lit((1 << width) - 1))
            value = value.bitwiseOR(F.shiftleft(part, at))
        trie = F.col("trie") * (len(orders) + 1) + k + 1
        tries.append(F.struct(trie.alias("trie"), F.shiftrightunsigned(value, rest).alias("lead"), F.lit(rest).alias("rest"), value.alias("path")))
    return rows.select("code", F.inline(F.array(*tries))), max(rest for _, rest in orders)


def links(codes: DataFrame, budget: int = 3) -> DataFrame:
    """Edges ``(a, b)`` that connect all ``code`` values within ``budget`` bits of each other.

    ``codes`` holds distinct signed longs. Each code enters one trie per pair of blocks,
    under the bits of these two; close codes share a subtree in one trie at least, so tasks
    walk subtrees on their own. Every task returns a spanning forest of what it finds
    instead of all pairs. The codes of a subtree with over :data:`BUCKET_ROWS` of them enter
    tries of their own, by the bits that are still free there, until every subtree is small.
    """
    rows, bits, done = codes.select(F.lit(0).cast("long").alias("trie"), F.col("code").alias("path"), "code"), 64, None
    while rows is not None:
        rows, bits = _entered(rows, bits, budget)
        sizes = checkpointed(rows.groupBy("trie", "lead").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
        most = BUCKET_ROWS if bits > LEAST_BITS else 1 << LEAST_BITS
        rows = rows.join(sizes, ["trie", "lead"])
        small = rows.where(F.col("n") <= most).select("trie", "lead", "rest", "path", "code")
        done = small if done is None else done.union(small)
        large = sizes.where(F.col("n") > most)
        rows = None if large.isEmpty() else checkpointed(rows.where(F.col("n") > most).select("trie", "path", "code"))
    rows = done.repartition("trie", "lead").sortWithinPartitions("trie", "lead", "path")

    def walk(table: pa.Table) -> pa.RecordBatch:
        trie, lead, rest, path, code = (table.column(i).to_numpy() for i in range(5))
        path = path.view(np.uint64)
        # Paths are sorted as signed longs: within a subtree the leading bits agree, so the order is the same.
        starts = np.flatnonzero(np.concatenate([[True], (trie[1:] != trie[:-1]) | (lead[1:] != lead[:-1])]))
        roots = np.arange(len(code))
        for x, y in trie_pairs(path, np.append(starts, len(code)), int(rest.max()), budget):
            roots = _joined(roots, x, y)
        linked = np.flatnonzero(roots != np.arange(len(code)))
        return pa.RecordBatch.from_arrays([pa.array(code[linked]), pa.array(code[roots[linked]])], ["a", "b"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            trie, lead = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cut = int(np.flatnonzero((trie != trie[-1]) | (lead != lead[-1]))[-1:].sum() + 1)
            if (trie[0], lead[0]) == (trie[-1], lead[-1]):
                if held and (held[-1].column(0)[-1].as_py(), held[-1].column(1)[-1].as_py()) != (trie[0], lead[0]):
                    yield walk(pa.Table.from_batches(held))
                    held = []
                held.append(batch)
                continue
            yield walk(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = [batch.slice(cut)]
        if held:
            yield walk(pa.Table.from_batches(held))

    return rows.mapInArrow(work, "a bigint, b bigint")


def simhash_classes(docs: DataFrame, width: int = 3, budget: int = 3) -> DataFrame:
    """Near-duplicate classes of documents by SimHash.

    Returns ``(doc_id, fingerprint, component_id)`` for every row of ``docs``. Words are runs
    of non-space characters with A-Z lower-cased; shingles have ``width`` words. Documents
    link when their fingerprints differ in at most ``budget`` bits, and ``component_id`` is
    the smallest ``doc_id`` reachable over links. Null, empty and blank texts have fingerprint
    zero and link like any other. Repeated rows stay repeated; a null ``doc_id`` is kept and
    never names a class unless the whole class has none. An empty table gives an empty result.
    """
    marks = checkpointed(fingerprints(docs, width))
    codes = checkpointed(marks.groupBy("code").agg(F.min("doc_id").alias("least")))
    roots = components(links(codes.select("code"), budget))
    rooted = checkpointed(codes.join(roots, codes["code"] == roots["vertex"], "left")
                          .select("code", "least", F.coalesce("root", "code").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = checkpointed(rooted.join(named, "root").select("code", "component_id"))
    digits = F.lower(F.lpad(F.hex("code"), 16, "0"))
    return marks.join(named, "code").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, width: int = 3, budget: int = 3) -> DataFrame:
    """``docs`` without near copies: of each class only the document with the smallest id stays.

    Rows with a null id stay. Rows that repeat an id are one document: they stay or go together.
    """
    classes = simhash_classes(docs, width, budget)
    copies = classes.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies.hint("merge"), col(docs, "doc_id") == copies["copy"], "left_anti")
