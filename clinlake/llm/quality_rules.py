"""Quality rules for documents: counts of words, symbols and repeats, and a hashed n-gram ratio.

Everything is built-in Spark functions; a text is only spread over rows to count n-grams
over the whole corpus.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.common import SPACES, checkpointed, col, replaced, words_of

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Cells that words are hashed into; the signs in words have as many of their own.
CELLS = 1 << 15
#: Everything but ASCII signs and white space.
LETTERS = "[^" + re.escape(string.punctuation + SPACES) + "]+"
#: A cell counts as seen so often more among trusted documents, and as expected so often more.
PRIOR = 10
#: A document whose mean log-likelihood ratio is below this is rejected.
LEAST_RATIO = -0.15


def _hashed(docs: DataFrame, *more: Column) -> DataFrame:
    """``(doc_id, lang, words, signs, n_words)`` and more; ``words``, and the ``signs`` in those that have any, are hashes.

    ``lang`` is empty where it is null or there is no such column.
    """
    text, lang = col(docs, "text"), col(docs, "lang") if "lang" in docs.columns else F.lit("")
    words, signs = (F.transform(words_of(t), lambda w: F.xxhash64(w)) for t in (text, F.regexp_replace(text, LETTERS, "")))
    rows = docs.select(col(docs, "doc_id").alias("doc_id"), F.coalesce(lang.cast("string"), F.lit("")).alias("lang"),
                       words.alias("words"), signs.alias("signs"), *more)
    return rows.withColumn("n_words", F.size("words"))


def _repeated(rows: DataFrame) -> DataFrame:
    """``rows`` with ``n_repeat_words``: words in a three-word window that is found twice or more.

    Equal windows are neighbours once sorted with their positions, so no step compares all pairs of windows.
    """
    hashes = F.transform("words", lambda h, i: F.xxhash64(h, F.get("words", i + 1), F.get("words", i + 2)))
    rows = rows.withColumn("hashes", F.slice(hashes, 1, F.greatest(F.col("n_words") - 2, F.lit(0))))
    placed = F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    rows = rows.withColumn("windows", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(placed)))
    same = lambda x, i: F.coalesce(x["hash"] == F.get("windows", i)["hash"], F.lit(False))
    alike = F.filter("windows", lambda x, i: same(x, i + 1) | same(x, i - 1))
    rows = rows.withColumn("twice", F.sort_array(F.transform(alike, lambda x: x["at"])))
    # Each window covers three words, less those that the next one found twice covers too.
    added = lambda p, i: F.least(F.lit(3), F.coalesce(F.get("twice", i + 1) - p, F.lit(3)))
    repeated = F.aggregate(F.transform("twice", added), F.lit(0).cast("long"), lambda a, x: a + x)
    return rows.withColumn("n_repeat_words", F.coalesce(repeated, F.lit(0).cast("long")))


def _salt(lang: Column) -> Column:
    """Languages share one table of cells; this moves a word's cell to another place in each."""
    return F.xxhash64(lang).bitwiseAND(CELLS - 1)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Per cell, the log of its count in trusted documents over the count expected from all of ``docs``.

    The cells of words come first, then those of signs. What is expected follows each language's share of trusted
    words, so a language with little trusted text is not held against its documents, and one without any has
    ratios of zero. Counts cover every document; only the sums per cell reach the driver. :data:`PRIOR` draws rare
    cells to zero, so little text is little evidence.
    """
    ids = trusted.select(col(trusted, "doc_id").alias("trusted_id")).distinct()
    # Cells take two bytes a word in the shuffle, less than the text. The plan is the same for any size.
    # Those of signs are negative.
    words, signs = (F.transform(c, lambda h: h.bitwiseAND(CELLS - 1)) for c in ("words", "signs"))
    cells = F.concat(F.transform(words, lambda h: h.cast("smallint")), F.transform(signs, lambda h: (h - CELLS).cast("smallint")))
    rows = _hashed(docs).select("doc_id", "lang", cells.alias("cells")).join(ids.hint("merge"), F.col("doc_id") == F.col("trusted_id"), "left")
    rows = rows.select("lang", F.col("trusted_id").isNotNull().cast("long").alias("good"), F.explode("cells").alias("cell"))
    counts = checkpointed(rows.groupBy("lang", "cell").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")))
    shares = counts.where("cell >= 0").groupBy(F.col("lang").alias("of")).agg((F.sum("good") / F.sum("n")).alias("share"))
    cell, salt = F.col("cell").cast("long"), _salt(F.col("lang"))
    place = F.when(cell >= 0, cell.bitwiseXOR(salt)).otherwise((cell + CELLS).bitwiseXOR(salt) + CELLS)
    sums = counts.join(shares, F.col("lang") == F.col("of")).groupBy(place.alias("place")).agg(F.sum("good"), F.sum(F.col("n") * F.col("share")))
    ratios = [0.0] * 2 * CELLS
    for at, good, expected in sums.collect():
        ratios[at] = math.log((good + PRIOR) / (expected + PRIOR))
    return ratios


def _judged(docs: DataFrame, trusted: DataFrame, *more: Column) -> DataFrame:
    """The columns of :func:`quality_rules`, and ``mark`` if it is among ``more``."""
    table = F.split(F.lit(",".join(f"{x:.5g}" for x in log_ratios(docs, trusted))), ",").cast("array<double>")
    text = F.coalesce(col(docs, "text"), F.lit(""))
    plain = replaced(text, SPACES, "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.ltrim(x, F.lit(SPACES)) != "")
    rows = _repeated(_hashed(docs, F.length(plain).cast("long").alias("word_chars"), lines.alias("lines"),
                             (F.length(plain) - F.length(replaced(plain, SYMBOLS, ""))).cast("long").alias("n_symbols"), *more))
    rows = rows.withColumn("salt", _salt(F.col("lang")))
    place = lambda gram: gram.bitwiseAND(CELLS - 1).bitwiseXOR(F.col("salt")).cast("int")
    add = lambda first: lambda total, gram: total + F.get(table, place(gram) + first)
    total = F.aggregate("signs", F.aggregate("words", F.lit(0.0), add(0)), add(CELLS))
    ratio = F.when(F.col("n_words") > 0, total / F.col("n_words")).otherwise(0.0)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.select("doc_id", F.col("n_words").cast("long"), "word_chars", "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       "n_repeat_words", failed.alias("base_failed"), ratio.alias("ratio"), *(["mark"] if more else []))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO))


def quality_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judge every document of ``docs`` by simple counts and by its likeness to trusted text.

    ``trusted`` lists the ``doc_id`` of documents known to be good. Returns, per row of
    ``docs``: ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    in three-word windows found twice or more), ``base_failed`` (under 50 words, or over
    half of them repeated), ``ratio`` and ``kept``.

    ``ratio`` is the mean log-likelihood ratio of the document's words, and of the signs in them, between
    two multinomials over hashed unigrams of its language (``lang``): that of the trusted documents and that
    of the whole corpus. ``kept`` is false if the base rules fail or the ratio is below
    :data:`LEAST_RATIO`. A null or empty text has no words, ratio zero, and fails. Repeated
    rows are judged alike; an empty table gives an empty result.
    """
    # Written, since a filter on a verdict would otherwise be pushed down to the text and
    # take all expressions above with it, nested into each other.
    return checkpointed(_judged(docs, trusted))


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_rules` keeps, each by the verdict on its own text, also where ids are null or repeated."""
    text = col(docs, "text")
    judged = checkpointed(_judged(docs, trusted, F.xxhash64(text).alias("mark")))
    good = judged.where("kept").select(F.col("doc_id").alias("good_id"), "mark").distinct()
    same = col(docs, "doc_id").eqNullSafe(good["good_id"]) & (F.xxhash64(text) == good["mark"])
    return docs.join(good.hint("merge"), same, "left_semi")
