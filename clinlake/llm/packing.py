"""Packs tokenized documents into training sequences of several permitted lengths."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clinlake.llm.common import col

#: Permitted sequence lengths in tokens.
CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: What each sequence costs besides its length, in tokens.
SEQUENCE_COST = 64
#: Length at which attention costs as much as everything else.
ATTENTION_LENGTH = 32_768
#: Pieces that are packed together. A block's bins need memory for its pieces only.
BLOCK_PIECES = 50_000
#: How byte-pair encodings of this family divide text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unbroken runs of white space or of anything else are encoded in parts of so many characters: the splitter's
#: stack and the time for merging grow with a run's length.
RUN = re.compile(r"(\s{10000}|\S{10000})")


def sequence_cost(capacity: int) -> float:
    """Training cost of a sequence, in tokens: linear work, attention that grows with the square, and a fixed part."""
    return capacity * (1 + capacity / ATTENTION_LENGTH) + SEQUENCE_COST


def best_fit(sizes: np.ndarray, capacities: tuple[int, ...] = CAPACITIES,
             cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """Pack items into bins of the permitted capacities: ``(capacity, items)`` per bin.

    Items go from large to small, each into the open bin that it fills best. If none has room,
    a bin opens, of the capacity with the least cost per token that the items still to come can
    put into it. At last every bin is downsized to the smallest capacity that holds its
    contents. No size may exceed the largest capacity.
    """
    sizes = np.asarray(sizes, np.int64)
    rest = int(sizes.sum())
    bins: list[list[int]] = []
    room: dict[int, list[int]] = {}  # bins by the room they have left
    some = 0  # the keys of room, as bits
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fits := some >> size:
            left = size + (fits & -fits).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left = min((c for c in capacities if c >= size), key=lambda c: (cost(c) / max(1, min(c, rest)), c))
            at = len(bins)
            bins.append([])
        bins[at].append(item)
        rest -= size
        left -= size
        room.setdefault(left, []).append(at)
        some |= 1 << left
    return [(min(c for c in capacities if c >= sizes[items].sum()), items) for items in bins]


def byte_pair_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file: a line for each token, its bytes in base 64 and its number."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def pieces(text: str | None, encoding: tiktoken.Encoding, longest: int) -> list[tuple[int, int, int]]:
    """``(start, end, tokens)`` of the parts of a text, in code points; all but the last have ``longest`` tokens.

    A part ends earlier where its last token ends inside a character.
    """
    tokens = [token for part in RUN.split(text or "") for token in encoding.encode_ordinary(part)]
    if len(tokens) <= longest:
        return [(0, len(text), len(tokens))] if tokens else []
    inside = lambda i: 0x80 <= encoding.decode_single_token_bytes(tokens[i])[0] < 0xC0
    out, a, start = [], 0, 0
    while a < len(tokens):
        b = min(a + longest, len(tokens))
        while a + 1 < b < len(tokens) and inside(b):
            b -= 1
        end = start + len(encoding.decode_bytes(tokens[a:b]).decode("utf-8", "ignore"))
        out.append((start, end, b - a))
        a, start = b, end
    return out


def pack_documents(docs: DataFrame, ranks: str, capacities: tuple[int, ...] = CAPACITIES,
                   cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Training sequences that hold every token of every document once.

    ``ranks`` is the path of a byte-pair rank file, read on the driver. Returns a row per sequence:
    ``sequence_id``, ``capacity`` (one of ``capacities``), ``tokens`` and ``pieces``, a list of
    ``(doc_id, start, end, tokens)`` with positions in code points. Documents longer than the
    largest capacity are cut into several pieces; nothing is truncated.

    Each task packs the documents of its own partition with :func:`best_fit`, up to
    :data:`BLOCK_PIECES` at a time, so texts are never shuffled, and only the last bins of a
    block stay partly filled. Null and empty texts have no tokens and no piece. Repeated rows are
    packed each; an empty table gives no sequence.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    with open(ranks, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def packed(block: list[tuple], ids: pa.DataType, first: int) -> pa.RecordBatch:
        bins = best_fit(np.array([p[3] for p in block]), capacities, cost)
        fields = pa.struct([("doc_id", ids), ("start", pa.int32()), ("end", pa.int32()), ("tokens", pa.int32())])
        parts = [[dict(zip(("doc_id", "start", "end", "tokens"), block[i])) for i in items] for _, items in bins]
        return pa.RecordBatch.from_arrays([
            pa.array(range(first, first + len(bins)), pa.int64()), pa.array([c for c, _ in bins], pa.int32()),
            pa.array([sum(p["tokens"] for p in x) for x in parts], pa.int32()), pa.array(parts, pa.list_(fields)),
        ], ["sequence_id", "capacity", "tokens", "pieces"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, block, ids, first = byte_pair_encoding(sent.value), [], None, TaskContext.get().partitionId() << 40
        for batch in batches:
            ids = batch.column(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                block += [(doc_id, *piece) for piece in pieces(text.as_py(), encoding, max(capacities))]
                if len(block) >= BLOCK_PIECES:
                    yield (out := packed(block, ids, first))
                    block, first = [], first + out.num_rows
        if block:
            yield packed(block, ids, first)

    rows = docs.select(col(docs, "doc_id").alias("doc_id"), col(docs, "text").alias("text"))
    return rows.mapInArrow(work, "sequence_id bigint, capacity int, tokens int, "
                                 f"pieces array<struct<doc_id:{kind},start:int,end:int,tokens:int>>")
