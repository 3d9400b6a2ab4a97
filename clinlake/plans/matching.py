"""Pairs of master patients that may be one person: equal birth date and nearly equal or exchanged names.

Names at most two edits apart have a text in common after deleting at most two characters from each. So names meet
in an equi-join on (birth date, such a text), and people born on one day are never all compared. A name has a hundred
such texts and more, which no size estimate of the crosswalk shows, so the joins are hinted to sort and merge: both
sides stay spread over the executors, and neither is gathered for a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.text import blank_to_null

#: Edits (inserted, deleted or substituted characters) between names that still count as similar.
EDITS = 2


def without_one(text: Column) -> Column:
    """All texts that are left when one character is deleted."""
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def deletion_variants(text: Column) -> Column:
    """The text, and all that is left of it after deleting up to :data:`EDITS` characters."""
    level, found = F.array(text), F.array(text)
    for _ in range(EDITS):
        level = F.array_distinct(F.flatten(F.transform(level, without_one)))
        found = F.concat(found, level)
    return F.array_distinct(F.transform(found, lambda x: F.xxhash64(x)))


def match_candidates(xwalk: DataFrame) -> DataFrame:
    """One row per unordered pair of crosswalk rows that may be one person, with the kind of match and a score.

    The full names are equal (EXACT), first and last name are exchanged (SWAPPED), or the full names are at most
    :data:`EDITS` edits apart (SIMILAR). Side a has the smaller name, then the smaller id. Rows
    without a birth date or one of the names have no partner.
    """
    names = [F.upper(F.trim(c)) for c in ("first_name", "last_name")]
    people = xwalk.select("mpi_id", "dob", names[0].alias("first"), names[1].alias("last"), F.concat_ws(" ", *names).alias("name"))
    people = people.where(F.col("dob").isNotNull() & blank_to_null(F.col("first")).isNotNull() & blank_to_null(F.col("last")).isNotNull())
    a, b = (people.select("dob", *(F.col(c).alias(f"{c}_{side}") for c in ("mpi_id", "first", "last", "name"))).hint("merge") for side in "ab")
    swapped = (F.col("first_a") == F.col("last_b")) & (F.col("last_a") == F.col("first_b"))

    exact = a.join(b, ["dob"]).where((F.col("name_a") == F.col("name_b")) & (F.col("mpi_id_a") < F.col("mpi_id_b")))
    exchanged = a.join(b, ["dob"]).where(swapped & (F.col("name_a") < F.col("name_b")))

    # Each name is compared once, however many people have it.
    spelled = people.select("dob", "name").distinct().withColumn("variant", F.explode(deletion_variants(F.col("name"))))
    one, two = (spelled.withColumnRenamed("name", f"name_{side}").hint("merge") for side in "ab")
    near = one.join(two, ["dob", "variant"]).where("name_a < name_b").select("dob", "name_a", "name_b").distinct()
    edits = F.levenshtein("name_a", "name_b", EDITS)
    near = near.withColumn("edits", edits).where("edits > 0")
    similar = near.join(a, ["dob", "name_a"]).join(b, ["dob", "name_b"]).where(~swapped)

    score = F.lit(100) - 100 * F.col("edits") / F.greatest(F.length("name_a"), F.length("name_b"))
    shaped = lambda rows, method, value: rows.select(
        "mpi_id_a", "mpi_id_b", "name_a", "name_b", "dob", F.lit(method).alias("match_method"),
        F.round(value, 2).cast("decimal(5,2)").alias("confidence_score"))
    return (shaped(exact, "EXACT", F.lit(100.0)).unionByName(shaped(exchanged, "SWAPPED", F.lit(100.0)))
            .unionByName(shaped(similar, "SIMILAR", score)))
