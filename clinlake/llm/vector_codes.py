"""Product codes for embedding vectors: exact Lloyd rounds that assign whole subtrees of cover trees."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.common import checkpointed, col

#: Vectors whose parts are put into trees together.
BLOCK = 1024
#: Levels of a tree below its roots. Each halves the radius.
LEVELS = 4
#: Nodes of so few points are not divided.
LEAF = 12


def cover_trees(points: np.ndarray, roots: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Cover trees over equally many points each: ``(order, levels)``.

    In ``order``, the points of every node lie side by side, and a node's centre comes first. A level
    has the nodes' first places and their radii. A node's children are balls of half its radius around
    points that are further apart than that; the first child keeps its parent's centre.
    """
    order, node = np.arange(len(points)), np.repeat(np.arange(roots), len(points) // roots)
    levels = []
    for level in range(LEVELS + 1):
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        sizes = np.diff(starts, append=len(node))
        away = points[order] - np.repeat(points[order[starts]], sizes, axis=0)
        radii = np.sqrt(np.maximum.reduceat((away * away).sum(axis=1), starts))
        levels.append((starts, radii))
        if level == LEVELS:
            return order, levels
        reach, child = np.repeat((radii / 2) ** 2, sizes), np.zeros(len(node), np.int64)
        rest, number = np.flatnonzero(np.repeat((sizes > LEAF) & (radii > 0), sizes)), 0
        while len(rest):
            # Every node's first point that is in no ball yet becomes the next centre.
            first = np.flatnonzero(np.diff(node[rest], prepend=-1))
            away = points[order[rest]] - np.repeat(points[order[rest[first]]], np.diff(first, append=len(rest)), axis=0)
            near = (away * away).sum(axis=1) <= reach[rest]
            child[rest[near]] = number
            rest, number = rest[~near], number + 1
        places = np.lexsort((child, node))
        order, node, child = order[places], node[places], child[places]
        node = np.cumsum((np.diff(node, prepend=-1) != 0) | (np.diff(child, prepend=-1) != 0)) - 1


def nearest(points: np.ndarray, books: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of each point to its part's codebook, and the nearest entry; of equal ones, the first."""
    away = points[:, None, :] - books[part]
    far = (away * away).sum(axis=2)
    return far, far.argmin(axis=1)


def assign(points: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], books: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Ranges of points with one nearest entry each: ``(starts, ends, parts, codes)``, level by level.

    ``points`` are in tree order. All points of a node go to its centre's nearest entry where, by the
    triangle inequality, no other entry can be as near to any of them. Only the other nodes are
    opened; points that are left at the end are compared themselves.
    """
    size = len(points) // len(books)
    opened = np.ones(len(levels[0][0]), bool)
    for level, (starts, radii) in enumerate([*levels, (np.arange(len(points)), np.zeros(len(points)))]):
        if level:
            opened = opened[np.searchsorted(above, starts, side="right") - 1]
        at = np.flatnonzero(opened)
        part, ends = starts[at] // size, np.append(starts, len(points))[at + 1]
        far, code = nearest(points[starts[at]], books, part)
        apart = np.sqrt(far)
        best = apart[np.arange(len(at)), code]
        apart[np.arange(len(at)), code] = np.inf
        # The margin exceeds the rounding errors of the roots.
        sure = (radii[at] == 0) | (best + 2 * radii[at] < apart.min(axis=1, initial=np.inf) * (1 - 1e-9))
        yield starts[at][sure], ends[sure], part[sure], code[sure]
        above, opened = starts, opened.copy()
        opened[at[sure]] = False


def _forest(rows: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors with the cover trees over each of their parts, built where the vectors lie."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), BLOCK):
                part = batch.slice(k, BLOCK)
                points = part.column(2).flatten().to_numpy().reshape(len(part), parts, -1).swapaxes(0, 1).reshape(len(part) * parts, -1)
                order, levels = cover_trees(points, parts)
                small = next(t for t in ("i2", "i4", "i8") if np.abs(points).max() <= np.iinfo(t).max)
                nodes = [[s.astype("i4").tobytes() for s, _ in levels], [r.tobytes() for _, r in levels]]
                ids = [pa.ListArray.from_arrays([0, len(part)], part.column(c)) for c in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*ids, pa.array([order.astype("i4").tobytes()]), pa.array([points[order].astype(small).tobytes()]),
                     *(pa.array([x], pa.list_(pa.binary())) for x in nodes)], ["ids", "labels", "place", "points", "starts", "radii"])

    types = {c: rows.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return rows.mapInArrow(work, f"ids array<{types['vec_id']}>, labels array<{types['label']}>, place binary, points binary, "
                                 "starts array<binary>, radii array<binary>")


def _trees(batches: Iterator[pa.RecordBatch], parts: int, width: int) -> Iterator[tuple]:
    """``(ids, labels, order, points, levels)`` of every block."""
    for batch in batches:
        for k in range(len(batch)):
            ids, labels = (batch.column(c)[k].values for c in (0, 1))
            place, points, starts, radii = (batch.column(c)[k].as_py() for c in range(2, 6))
            points = np.frombuffer(points, f"i{len(points) // (len(ids) * parts * width)}").astype(np.int64).reshape(-1, width)
            levels = [(np.frombuffer(s, "i4"), np.frombuffer(r)) for s, r in zip(starts, radii)]
            yield ids, labels, np.frombuffer(place, "i4"), points, levels


def _totals(forest: DataFrame, books: np.ndarray) -> np.ndarray:
    """Count and componentwise sum of the parts that each codebook entry is nearest to."""
    parts, codes, width = books.shape

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, codes, width + 1), np.int64)
        for *_, points, levels in _trees(batches, parts, width):
            upto = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(points, axis=0)])
            for starts, ends, part, code in assign(points, levels, books):
                np.add.at(totals, (part, code), np.column_stack([ends - starts, upto[ends] - upto[starts]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.reshape(-1))], ["cell", "total"])

    totals = np.zeros(parts * codes * (width + 1), np.int64)
    for cell, total in forest.mapInArrow(work, "cell bigint, total bigint").groupBy("cell").agg(F.sum("total")).collect():
        totals[cell] = total
    return totals.reshape(parts, codes, width + 1)


def _coded(forest: DataFrame, books: np.ndarray) -> DataFrame:
    """Code and squared error of every vector."""
    parts, _, width = books.shape
    types = {f.name: f.dataType.elementType.simpleString() for f in forest.schema if f.name in ("ids", "labels")}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, place, points, levels in _trees(batches, parts, width):
            codes, errors = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
            for starts, ends, _, code in assign(points, levels, books):
                sizes = ends - starts
                within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                codes[place[np.repeat(starts, sizes) + within]] = np.repeat(code, sizes)
            away = points - books[place // len(ids), codes[place]]
            errors[place] = (away * away).sum(axis=1)
            text = ["".join(f"{c:02x}" for c in row) for row in codes.reshape(parts, -1).T.tolist()]
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array(text), pa.array(errors.reshape(parts, -1).sum(axis=0))],
                                             ["vec_id", "label", "code", "error"])

    return forest.mapInArrow(work, f"vec_id {types['ids']}, label {types['labels']}, code string, error bigint")


def compress(vectors: DataFrame, parts: int = 8, codes: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Code every vector of ``vectors`` (``vec_id``, ``embedding``, ``label``) by the nearest entries of learned codebooks.

    Components become whole numbers, ``floor(scale * x)``, and vectors are cut into equal ``parts``. The
    codebook of a part starts with that part of the vectors with the smallest ids; each of ``rounds``
    rounds replaces every entry by the mean (rounded down) of the parts nearest to it. All of it is
    exact, also for ties, which go to the first entry.

    Returns ``vec_id``, ``code`` (two hex digits a part), ``error`` (squared distances summed over
    parts), ``label_error`` (errors summed over equal labels, nulls together) and ``codebooks_sha256``.

    The trees are built once, inside partitions, and written to the shared checkpoint folder; a
    round sends only sums per entry. Vectors that are null, hold null or non-finite components, or differ
    in length from the one with the smallest id are left out. Repeated rows count each. With fewer
    vectors than ``codes``, codebooks are smaller; an empty table gives an empty result. Sums are exact
    for components up to about ``2**28 / scale``.
    """
    values = col(vectors, "embedding").cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(col(vectors, "vec_id").alias("vec_id"), col(vectors, "label").alias("label"),
                          F.when(usable, F.transform(values, lambda x: F.floor(x * scale))).alias("numbers")).where("numbers is not null")
    first = [r.numbers for r in rows.orderBy(F.col("vec_id").asc_nulls_last(), "numbers").limit(codes).collect()]
    width = len(first[0]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    if not width:
        rows = rows.limit(0)
    first = [x for x in first if len(x) == width]
    books = np.array(first, np.int64).reshape(len(first), parts, -1 if first else 1).swapaxes(0, 1)
    forest = checkpointed(_forest(rows.where(F.size("numbers") == width), parts))
    for _ in range(rounds if first else 0):
        totals = _totals(forest, books)
        used = totals[:, :, :1] > 0
        books = np.where(used, totals[:, :, 1:] // np.maximum(totals[:, :, :1], 1), books)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    found = checkpointed(_coded(forest, books))
    sums = found.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (found.join(sums, found["label"].eqNullSafe(sums["of"]))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
