"""Removal of runs of lines that repeat an earlier run, found by winnowing line hashes.

Everything is built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.llm.common import SPACES, checkpointed, col, words_of

#: A run of lines counts as repeated from so many words on.
LEAST_WORDS = 50


def _lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, mark, at, hash, words)`` of every line with a word; ``mark`` is a hash of the text.

    Rows that repeat both id and text give their lines once.
    """
    text = col(docs, "text")
    rows = docs.select(col(docs, "doc_id").alias("doc_id"), F.xxhash64(text).alias("mark"),
                       F.posexplode(F.split(text, "\n")).alias("at", "line"))
    rows = rows.where(F.ltrim("line", F.lit(SPACES)) != "")
    rows = rows.select("doc_id", "mark", "at", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
                       .alias("hash"), F.size(words_of(F.col("line"))).alias("words"))
    copy = F.row_number().over(Window.partitionBy("doc_id", "mark", "at").orderBy("at"))
    return rows.withColumn("copy", copy).where("copy = 1").drop("copy")


def _windows(lines: DataFrame, least: int) -> DataFrame:
    """The shortest run of ``least`` words or more from every line on, with its fingerprint.

    ``fingerprint`` is the smallest line hash in the run, ``fresh`` tells whether the window
    before selected another line, ``hashes`` are the run's line hashes, ``ends`` the positions
    where it may end: its own last line, or one of the lines after it that no later window
    reaches. Two equal runs of ``least`` words anywhere hold equal windows, so they share a
    fingerprint.
    """
    doc = Window.partitionBy("doc_id", "mark")
    along = doc.orderBy("at")
    rows = lines.withColumn("before", F.coalesce(F.sum("words").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    run = doc.orderBy("before").rangeBetween(0, least - 1)
    rows = rows.select("doc_id", "mark", "at", F.min(F.struct("hash", "at")).over(run).alias("least"),
                       F.collect_list(F.struct("hash", "at")).over(run).alias("run"), (F.sum("words").over(run) >= least).alias("full"))
    later, size = F.lead("run").over(along), F.size("run")
    # The next window leaves out this one's first line; its own last line is for itself to match.
    known = F.size(later) - F.lead("full").over(along).cast("int")
    tail = F.when(known >= size, F.slice(later, size, known - size + 1))
    fresh = F.coalesce(F.lag("least").over(along)["at"] != F.col("least")["at"], F.lit(True))
    rows = rows.select("*", F.coalesce(tail, F.slice("run", 1, 0)).alias("tail"), fresh.alias("fresh"))
    return rows.where("full").select("doc_id", "mark", "at", F.col("least")["hash"].alias("fingerprint"), "fresh", "run", "tail")


def repeated_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, mark, first, last)``: lines that repeat a run of ``least`` words or more.

    A line is in the result if a run around it equals a run that ended earlier, in document
    order by ``doc_id``, then line. Window minima are the fingerprints: those selected at one
    place only are dropped, the others' positions are joined, and each match is extended by
    further equal lines after it; lines before it belong to windows of their own. A run joins
    with its first occurrence alone, never with all others. Ranges of a document may touch
    but not overlap.
    """
    windows = checkpointed(_windows(_lines(docs), least))
    shared = checkpointed(windows.groupBy("fingerprint").agg(F.sum(F.col("fresh").cast("long")).alias("n")).where("n > 1")
                          .select("fingerprint"))
    windows = windows.join(shared, "fingerprint")
    ends = F.transform(F.sequence(F.lit(0), F.size("tail")), lambda n: F.concat("run", F.slice("tail", 1, n)))
    runs = windows.select("doc_id", "mark", "at", F.explode(ends).alias("run"))
    hashes = F.transform("run", lambda x: x["hash"])
    runs = runs.select("doc_id", "mark", "at", F.element_at("run", -1)["at"].alias("last"),
                       F.xxhash64(hashes).alias("key"), F.xxhash64(F.lit(1), hashes).alias("check"))
    runs = checkpointed(runs)
    first = F.min(F.struct("doc_id", "mark", "at", "last")).alias("origin")
    firsts = checkpointed(runs.groupBy("key", "check").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1"))
    # A repeat starts after its origin's end, so a line that is repeated over and over keeps its first run.
    end = F.struct(*(F.col("origin")[c].alias(a) for c, a in (("doc_id", "doc_id"), ("mark", "mark"), ("last", "at"))))
    found = runs.join(firsts, ["key", "check"]).where(F.struct("doc_id", "mark", "at") > end)
    found = found.groupBy("doc_id", "mark", "at").agg(F.max("last").alias("last"))
    # Overlapping and touching ranges become one.
    along = Window.partitionBy("doc_id", "mark").orderBy("at")
    reach = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("new", F.coalesce(F.col("at") > reach, F.lit(True)).cast("int"))
    found = found.withColumn("range", F.sum("new").over(along))
    return found.groupBy("doc_id", "mark", "range").agg(F.min("at").alias("first"), F.max("last").alias("last")).drop("range")


def drop_repeated_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the lines of :func:`repeated_runs` deleted from ``text``; other columns stay.

    The first occurrence of a run keeps its lines. A text may become empty; its row stays. Null
    and empty texts stay as they are, rows that repeat both id and text are treated alike, and
    an empty table gives an empty result.
    """
    runs = repeated_runs(docs, least).groupBy("doc_id", "mark").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    runs = checkpointed(runs)
    text, cut = col(docs, "text"), runs["runs"]
    joined = docs.join(runs.hint("merge"), col(docs, "doc_id").eqNullSafe(runs["doc_id"]) & (F.xxhash64(text) == runs["mark"]), "left")

    def left(lines: Column) -> Column:
        """The lines from the end of each deleted range to the start of the next."""
        stays = F.transform(F.sequence(F.lit(0), F.size(cut)), lambda i: F.struct(
            F.coalesce(F.get(cut, i - 1)["last"] + 1, F.lit(0)).alias("from"),
            F.coalesce(F.get(cut, i)["first"], F.size(lines)).alias("to")))
        return F.flatten(F.transform(stays, lambda r: F.slice(lines, r["from"] + 1, r["to"] - r["from"])))

    # As a lambda's argument, the split text is computed once per row.
    kept = F.array_join(F.get(F.transform(F.array(F.split(text, "\n")), left), 0), "\n")
    new = F.when(cut.isNull(), text).otherwise(kept)
    return joined.select(*(new.alias(c) if c == "text" else col(docs, c) for c in docs.columns))
