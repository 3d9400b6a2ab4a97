"""How document filters interact: decision diagrams over which of them each document fails."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.common import col

#: The filters, in the order of their bits. All but E look at one text alone.
FILTERS = "ABCDE"
CAPITALS, SIGNS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", frozenset("#$%&*|")
#: What a diagram counts: documents, and those of them that are labelled good and toxic.
WEIGHTS = ("n", "good", "toxic")


def failures(text: str) -> int:
    """The filters A to D that a text fails, as bits.

    A: under 50 words. B: fewer than 65 % of the words are different. C: over 5 % capitals. D: holds a sign of :data:`SIGNS`.
    """
    data = text.encode()
    words = data.split()  # at the six ASCII white spaces
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * len(text), not SIGNS.isdisjoint(text))
    return sum(bit << k for k, bit in enumerate(failed))


def neighbour_orders(names: str) -> Iterator[tuple[str, int]]:
    """All orders of ``names``, each with the place at which two neighbours were swapped to get it from the one before.

    The first order is ``names`` itself, with place -1. The last name walks through every order of the others, back and forth.
    """
    if len(names) < 2:
        yield names, -1
        return
    last, down = names[-1], True
    for rest, place in neighbour_orders(names[:-1]):
        ways = range(len(rest), -1, -1) if down else range(len(rest) + 1)
        for k, at in enumerate(ways):
            # While the last name stands at one end, two of the others swap.
            swap = (place + (not down) if place >= 0 else -1) if k == 0 else at if down else at - 1
            yield rest[:at] + last + rest[at:], swap
        down = not down


class Diagram:
    """Decision diagram with a filter per level and counts at every node.

    A node is ``(total, passing, failing)``, a leaf ``(total,)``. Equal nodes are one object.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], levels: int):
        self._nodes: dict[tuple, tuple] = {}
        zero = (0,) * len(WEIGHTS)
        nodes = [self._same((counts.get(mask, zero),)) for mask in range(1 << levels)]
        while len(nodes) > 1:  # the last filter's bit is the highest, so its halves meet first
            half = len(nodes) // 2
            nodes = [self.node(a, b) for a, b in zip(nodes[:half], nodes[half:])]
        self.root = nodes[0]

    def _same(self, node: tuple) -> tuple:
        return self._nodes.setdefault(node, node)

    def node(self, passing: tuple, failing: tuple) -> tuple:
        return self._same((tuple(map(sum, zip(passing[0], failing[0]))), passing, failing))

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the next one. Nodes above and below keep their counts."""

        @cache
        def swapped(node: tuple, down: int) -> tuple:
            total, passing, failing = node
            if down:
                return self._same((total, swapped(passing, down - 1), swapped(failing, down - 1)))
            return self._same((total, self.node(passing[1], failing[1]), self.node(passing[2], failing[2])))

        self.root = swapped(self.root, level)

    def steps(self) -> Iterator[tuple[tuple, tuple, tuple]]:
        """``(kept, removed, only)`` per level, along the path on which every filter passes.

        ``only`` counts what fails at this level and passes all others.
        """
        node = self.root
        while len(node) > 1:
            _, passing, failing = node
            alone = failing
            while len(alone) > 1:
                alone = alone[1]
            yield passing[0], failing[0], alone[0]
            node = passing


def audit_part(counts: dict[int, tuple[int, ...]], names: str = FILTERS) -> pd.DataFrame:
    """One part's row per order of the filters and step. ``counts`` has :data:`WEIGHTS` per mask of failures."""
    diagram, rows = Diagram(counts, len(names)), []
    removed_ever, failing = dict.fromkeys(names, 0), {}
    for order, place in neighbour_orders(names):
        if place >= 0:
            diagram.swap(place)
        failing.setdefault(order[0], diagram.root[2][0][0])
        for step, (name, (kept, removed, only)) in enumerate(zip(order, diagram.steps()), 1):
            removed_ever[name] += removed[0]
            rows.append((order, step, kept[0], removed[0], name, only[0], removed[1], removed[2]))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "name", "unique_fails", "good_lost", "toxic_lost"])
    return out.assign(redundant=out["name"].map(failing) - out["removed"], shapley=out["name"].map(removed_ever))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, mask)`` with :data:`WEIGHTS`: at most 32 rows per source, whatever the number of documents."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(2)]
            same = pa.array([hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], same, pa.array(map(failures, texts), pa.int32())], ["doc_id", "part", "same", "mask"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(col(docs, "doc_id").alias("doc_id"), F.coalesce(col(docs, "source").cast("string"), F.lit("")).alias("part"),
                       col(docs, "text").alias("text")).mapInArrow(work, f"doc_id {kind}, part string, same binary, mask int")
    marked = lambda name: F.max((col(labels, name) == 1).cast("int"))
    marks = labels.groupBy(col(labels, "doc_id").alias("of")).agg(marked("quality").alias("good"), marked("toxic").alias("toxic"))
    rows = rows.join(marks, rows["doc_id"] == marks["of"], "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("good", "toxic")})
    # Copies are counted before they meet: a text has few combinations of part and labels, however often it is there.
    key = ["same", "part", "mask", "good", "toxic", F.col("doc_id").isNull().alias("no_id")]
    ids = rows.groupBy("doc_id", *key).agg(F.count(F.lit(1)).alias("n"))
    groups = ids.groupBy(*key[:5], "no_id").agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    # Of equal texts, the rows with the smallest id pass E, and those without an id, which is not larger than any.
    least = F.min(F.when(~F.col("no_id"), F.col("first.doc_id"))).over(Window.partitionBy("same"))
    passing = F.when(F.col("no_id"), F.col("n")).when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    last = F.lit(1 << FILTERS.index("E"))
    groups = groups.withColumn("passing", passing)
    both = F.array(F.struct(F.col("mask"), F.col("passing").alias("n")), F.struct((F.col("mask") + last).alias("mask"), (F.col("n") - F.col("passing")).alias("n")))
    return (groups.select("part", "good", "toxic", F.inline(both)).groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of five filters removes from each part of ``docs``, for every order in which they may run.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. A part is a value of ``source``, or an empty
    string for null. Filters A to D are those of :func:`failures`; E fails documents whose text is that of any
    document with a smaller id. Returns a row per ``part``, ``filter_order`` (such as ``CABED``) and ``step``
    from 1 to 5, with counts of documents within the part: ``kept`` after this step, ``removed`` by it, ``redundant``
    (failing its filter, but removed earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed here and labelled so), and ``shapley``: what the filter removes, summed over all orders.

    A null text counts as empty and fails A. Repeated rows count each and don't make each other fail E, having one id.
    Where labels are repeated, one that says so is enough. An empty table gives an empty result.
    """

    def audited(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = {mask: (n, good, toxic) for mask, n, good, toxic in rows[["mask", *WEIGHTS]].itertuples(index=False)}
        return audit_part(counts).assign(part=key[0])[[c.split()[0] for c in schema]]

    schema = ["part string", "filter_order string", "step int", *(f"{c} bigint" for c in (
        "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))]
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audited, ", ".join(schema))
