"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.common import col

#: N-grams in a profile.
PROFILE = 400
#: Answer for texts without a letter.
UNKNOWN = "und"
#: Characters whose n-grams are counted at once.
CHARS_AT_ONCE = 1 << 20


def letter_table() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((not 0xD800 <= c < 0xE000 and chr(c).isalpha() for c in range(0x110000)), bool)


def grams(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 1- to 3-grams of a text's lower-case words, as numbers, and their counts.

    Words are runs of letters with a mark before and after. Each character takes 21 bits.
    """
    found, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(0, len(text), CHARS_AT_ONCE):
        points = np.frombuffer(text[at:at + CHARS_AT_ONCE].lower().encode("utf-32-le", "replace"), np.uint32)
        marked = np.concatenate([[1], np.where(letters[points], points + 1, 1), [1]]).astype(np.int64)
        marked = marked[np.concatenate([[True], (marked[1:] != 1) | (marked[:-1] != 1)])]
        two = marked[:-1] << 21 | marked[1:]
        three = (two[:-1] << 21 | marked[2:])[marked[1:-1] != 1]
        parts = np.concatenate([marked[marked != 1], two, three])
        some, n = np.unique(parts, return_counts=True)
        if not at:
            found, counts = some, n
        else:
            found, back = np.unique(np.concatenate([found, some]), return_inverse=True)
            counts = np.bincount(back, np.concatenate([counts, n])).astype(np.int64)
    return (found, counts) if (found > 1).any() and (found < 1 << 21).any() else (found[:0], counts[:0])


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, list[int]]:
    """Per language its ``size`` most frequent n-grams, the most frequent first.

    Learns from every row of ``docs`` with a ``lang`` and a text. Each task adds up the n-grams of
    its documents before the shuffle; ``size`` numbers per language reach the driver.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, names, parts, held = letter_table(), [], [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(lang)
                parts.append(grams(text.as_py(), letters))
                held += len(parts[-1][0])
                if held >= CHARS_AT_ONCE:
                    yield from summed(names, parts)
                    names, parts, held = [], [], 0
        yield from summed(names, parts)

    def summed(names: list[str], parts: list) -> Iterator[pa.RecordBatch]:
        for lang in sorted(set(names)):
            own = [p for name, p in zip(names, parts) if name == lang]
            found, back = np.unique(np.concatenate([g for g, _ in own]), return_inverse=True)
            total = np.bincount(back, np.concatenate([n for _, n in own]), len(found)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total)],
                                             ["lang", "gram", "n"])

    rows = docs.select(col(docs, "lang").alias("lang"), col(docs, "text").alias("text")).where("lang is not null and text is not null")
    counts = rows.mapInArrow(work, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= size).orderBy("lang", "place").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, from its text alone.

    The document's ``size`` most frequent n-grams are ranked. For each language the distance is
    the sum of how far each is out of place in the language's profile, ``size`` where it is missing
    (Cavnar and Trenkle, "N-Gram-Based Text Categorization"). The nearest language wins, the first
    by name of equally near ones; ``score`` is one less the distance over the largest possible.
    Null texts and texts without a letter, and all texts if there is no profile, give
    :data:`UNKNOWN` and zero. Repeated rows are judged alike; an empty table gives an empty result.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = sorted(profiles)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        known = np.unique(np.array([g for p in profiles.values() for g in p] + [0], np.int64))
        # Rank of each known n-gram per language; the largest int where it is missing.
        ranks = np.full((len(names), len(known)), 1 << 30)
        for i, name in enumerate(names):
            ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

        def judge(text: str | None) -> tuple[str, float]:
            found, counts = grams(text or "", letters)
            if not len(found) or not names:
                return UNKNOWN, 0.0
            top = found[np.argsort(-counts, kind="stable")[:size]]
            at = np.minimum(np.searchsorted(known, top), len(known) - 1)
            far = np.where(known[at] == top, np.minimum(np.abs(ranks[:, at] - np.arange(len(top))), size), size).sum(1)
            best = int(far.argmin())
            return names[best], 1 - float(far[best]) / (size * len(top))

        for batch in batches:
            got = [judge(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([g[0] for g in got], pa.string()),
                                              pa.array([g[1] for g in got], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(col(docs, "doc_id").alias("doc_id"), col(docs, "text").alias("text"))
    return rows.mapInArrow(work, f"doc_id {kind}, lang_pred string, score double")
