"""Token counts by a finite-state transducer compiled from a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clinlake.llm.common import col

#: Texts are joined and run through the transducer in blocks of about this many bytes.
BLOCK_BYTES = 4 << 20
#: Chunks that a block is cut into. All of them advance by one byte at a time, together.
CHUNKS = 4096
#: Compiled states that are kept. Beyond that, only those in use stay, so memory is bounded.
STATES = 1 << 18
#: Slots of the table that looks up the moves of all chunks at once, and the factor that spreads them.
SLOTS, SPREAD = 1 << 20, 0x9E3779B1
#: Kinds of characters that the splitter tells apart.
LETTER, NUMBER, SPACE, OTHER, END = range(5)
#: What ends each text: a byte that UTF-8 never has, and a number behind the last code point.
END_BYTE, END_POINT = 0xFF, 0x110000


def character_kinds(tokenizer: Tokenizer) -> np.ndarray:
    """The kind of every code point, and of :data:`END_POINT`.

    Libraries follow different versions of Unicode. Where a character is new to one of them,
    the tokenizer's own splitter is asked.
    """
    points = [c for c in range(END_POINT) if not 0xD800 <= c < 0xE000]
    text, kinds = "".join(map(chr, points)), np.full(END_POINT + 1, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        for match in regex.finditer(pattern, text):
            kinds[points[match.start()]] = kind
    joins = lambda a, c: len(tokenizer.pre_tokenizer.pre_tokenize_str(a + chr(c))) == 1
    for c in np.flatnonzero(kinds < OTHER).tolist():
        if unicodedata.category(chr(c)) == "Cn":
            kinds[c] = LETTER if joins("a", c) else NUMBER if joins("1", c) else OTHER
    kinds[END_POINT] = END
    return kinds


def word_starts(points: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Whether a word starts at each code point, as byte-level BPE splits text before merging.

    Words are runs of one kind with at most one blank in front, the endings of English
    contractions, and white space. Whether one starts depends on few neighbours only.
    """
    kind = kinds[points]
    before, after = np.concatenate([[END], kind[:-1]]), np.concatenate([kind[1:], [END]])
    blank_before = np.concatenate([[False], points[:-1] == ord(" ")])
    # Of several white spaces in front of a word, the last stands apart from the others.
    starts = np.where(kind == SPACE, (before != SPACE) | (after < SPACE) | (after == OTHER), (kind != before) & ~blank_before) | (kind == END)
    quotes = np.flatnonzero((points == ord("'")) & starts)
    next_is = lambda k, letters: np.isin(points[np.minimum(quotes + k, len(points) - 1)], [ord(x) for x in letters])
    short = quotes[next_is(1, "stmd")]
    long = quotes[(next_is(1, "rv") & next_is(2, "e")) | (next_is(1, "l") & next_is(2, "l"))]
    starts[short + 1] = starts[long + 1] = starts[long + 2] = False
    starts[short + 2] = starts[long + 3] = True
    return starts


class Transducer:
    """Deterministic transducer that reads bytes and emits how many tokens each one adds.

    The number may be negative: a byte can let several tokens merge into one. A state holds, for
    every earlier place where a token that is not complete yet may have begun, the place in the
    tree of tokens, the token before it, and how many tokens fewer there were. That is all that
    later bytes depend on, so there are finitely many states. They are compiled when first reached.

    An encoding is right if and only if each two neighbours in it are the encoding of their joint
    text. So the token that ends at a byte is the one whose predecessor may stand beside it.
    """

    def __init__(self, model: dict, kinds: np.ndarray):
        letters = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
        letters |= {chr(256 + i): c for i, c in enumerate(c for c in range(256) if chr(c) not in letters)}
        self.kinds, self.merges, self.parts = kinds, {}, {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[left, right] = rank
            self.parts.setdefault(left + right, (left, right))
        self.child: dict[tuple[int, int], int] = {}
        self.token: dict[int, str] = {}
        for token in [*letters, *self.parts]:
            node = 0
            for letter in token:
                node = self.child.setdefault((node, letters[letter]), len(self.child) + 1)
            self.token[node] = token
        self.inner = {node for node, _ in self.child}
        self.neighbours = cache(self._neighbours)
        self._clear()

    def _clear(self) -> None:
        self.number: dict[tuple, int] = {}
        self.content: list[tuple] = []
        self.moves: dict[int, tuple[int, int]] = {}
        self.neighbours.cache_clear()
        # The moves made last, in arrays for many look-ups at once. Of those that share a slot, the latest is there.
        self.keys = np.full(SLOTS, -1, np.int64)
        self.targets, self.added = np.zeros(SLOTS, np.int32), np.zeros(SLOTS, np.int16)
        # The first state ignores what is left of a word that began before; the second starts a word.
        self._state(())
        self._state(((0, None, 0),))

    def _state(self, content: tuple) -> int:
        state = self.number.setdefault(content, len(self.content))
        if state == len(self.content):
            self.content.append(content)
        return state

    def _neighbours(self, left: str, right: str) -> bool:
        """Whether no merge across the border comes before those that build ``left`` and ``right``.

        The later of the merges that touch the border is undone first. Of equal merges, the left one came first.
        """
        due = inf
        while True:
            if self.merges.get((left, right), inf) < due:
                return False
            ranks = [self.merges[self.parts[x]] if x in self.parts else -1 for x in (left, right)]
            if max(ranks) < 0:
                return True
            if ranks[0] > ranks[1]:
                due, left = ranks[0], self.parts[left][1]
            else:
                due, right = ranks[1] + 0.5, self.parts[right][0]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The state behind ``byte``, and the tokens added."""
        if not state or byte == END_BYTE:
            return state, 0
        begun, ending = [], None
        for node, last, fewer in self.content[state]:
            node = self.child.get((node, byte))
            if node is None:
                continue
            token = self.token.get(node)
            if ending is None and token and (last is None or self.neighbours(last, token)):
                ending = token, fewer + 1
            if node in self.inner:
                begun.append((node, last, fewer))
        token, added = ending
        return self._state((*((node, last, fewer - added) for node, last, fewer in begun), (0, token, 0))), added

    def step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states behind one more byte each, and the tokens added."""
        if len(self.content) > STATES:
            contents = [self.content[s] for s in states.tolist()]
            self._clear()
            states = np.array([self._state(c) for c in contents])
        keys = states.astype(np.int64) << 8 | data
        slots = keys * SPREAD >> 7 & SLOTS - 1
        targets, added = self.targets[slots], self.added[slots]
        for i in np.flatnonzero(self.keys[slots] != keys).tolist():
            key, slot = int(keys[i]), int(slots[i])
            if key not in self.moves:
                self.moves[key] = self._compile(key >> 8, key & 0xFF)
            self.keys[slot] = key
            self.targets[slot], self.added[slot] = targets[i], added[i] = self.moves[key]
        return targets, added

    def added_tokens(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens that each byte adds; a text's sum is its number of tokens.

        The bytes are cut into chunks. From its first word on, a chunk's way does not depend on the
        state it is entered in, so its map of states is constant but for the word that reaches into
        it. All chunks run side by side first. Composing their maps then takes the words that cross
        a border, which run side by side too, each from the state its chunk was left in.
        """
        width = -(-len(data) // CHUNKS)
        fill = CHUNKS * width - len(data)
        data, starts = np.append(data, np.full(fill, END_BYTE, np.uint8)), np.append(starts, np.ones(fill, bool))
        columns, at_start = (np.ascontiguousarray(x.reshape(CHUNKS, width).T) for x in (data, starts))
        added, states = np.empty((width, CHUNKS), np.int16), np.zeros(CHUNKS, np.int32)
        for k in range(width):
            states, added[k] = self.step(np.where(at_start[k], 1, states), columns[k])
        added = np.ascontiguousarray(added.T).reshape(-1)
        places, borders = np.flatnonzero(np.append(starts, True)), np.arange(1, CHUNKS + 1) * width
        ends = places[np.searchsorted(places, borders)]
        crossing = (ends > borders) & (states > 0)
        states, borders, ends = states[crossing], borders[crossing], ends[crossing]
        while len(states):
            states, added[borders] = self.step(states, data[borders])
            borders = borders + 1
            more = borders < ends
            states, borders, ends = states[more], borders[more], ends[more]
        return added

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        points = np.frombuffer("".join(t + "\0" for t in texts).encode("utf-32-le"), np.uint32).copy()
        points[np.cumsum([len(t) + 1 for t in texts]) - 1] = END_POINT
        data = np.frombuffer(b"".join(t.encode() + bytes([END_BYTE]) for t in texts), np.uint8)
        starts = np.zeros(len(data), bool)
        starts[np.flatnonzero(data & 0xC0 != 0x80)] = word_starts(points, self.kinds)
        ends = np.flatnonzero(data == END_BYTE)
        return np.diff(np.cumsum(self.added_tokens(data, starts), dtype=np.int64)[ends], prepend=0)


@lru_cache(maxsize=1)
def compiled(model: bytes, kinds: bytes) -> Transducer:
    """The transducer of a tokenizer file; a Python worker keeps what it has compiled from task to task."""
    return Transducer(json.loads(model)["model"], np.frombuffer(kinds, np.uint8))


def _parts(text: str) -> Iterator[str]:
    """Parts of a very long text that have as many tokens together as the text: cuts lie before a blank between letters."""
    start = 0
    while len(text) - start > BLOCK_BYTES and (cut := re.compile("(?<=[a-z]) (?=[a-z])").search(text, start + BLOCK_BYTES)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def _blocks(texts: Iterator[str | None], special: re.Pattern) -> Iterator[tuple[list[int], list[str]]]:
    """Parts of the texts with each one's place in ``texts``, in blocks of limited size.

    A text is divided at special tokens, too; each of these adds one place without a part.
    """
    places, parts, size = [], [], 0
    for place, text in enumerate(texts):
        for segment in special.split(text or ""):
            for part in _parts(segment):
                places.append(place)
                parts.append(part)
                size += len(part)
                if size > BLOCK_BYTES:
                    yield places, parts
                    places, parts, size = [], [], 0
    if parts:
        yield places, parts


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every document as the given byte-level BPE tokenizer makes them.

    ``tokenizer`` is the path of a ``tokenizers`` file, read on the driver. Returns, per row of
    ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens). No tokens are added at the begin or end; the strings of special tokens inside a text
    count as one token each. A null or empty text has no bytes and no tokens. Repeated rows are
    counted each; an empty table gives an empty result. Texts are never shuffled.
    """
    with open(tokenizer, "rb") as file:
        model = file.read()
    found = json.loads(model)
    splitter = found["pre_tokenizer"] or {}
    if found["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or found["normalizer"]:
        raise ValueError("only byte-level BPE without a normalizer can be compiled")
    # A pattern without alternatives would match everywhere, so there is one that matches nowhere.
    special = "|".join([*(re.escape(t["content"]) for t in found["added_tokens"]), "(?!)"])
    kinds = character_kinds(Tokenizer.from_str(model.decode())).tobytes()
    sent = docs.sparkSession.sparkContext.broadcast((model, kinds))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(*sent.value)
        for batch in batches:
            texts = batch.column(1)
            tokens = np.zeros(len(texts), np.int64)
            for places, parts in _blocks((t.as_py() for t in texts), re.compile(special)):
                np.add.at(tokens, places, transducer.count(parts))
            tokens += [len(re.findall(special, t.as_py() or "")) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(col(docs, "text"), F.lit(""))
    rows = docs.select(col(docs, "doc_id").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc_id {kind}, n_bytes bigint, n_tokens bigint").withColumn("over_limit", F.col("n_tokens") > limit)
