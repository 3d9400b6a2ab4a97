"""Encounters for research: patients under keyed tokens, times moved by a secret number of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days by which a patient's times are moved back at most.
MOST_DAYS = 365
#: Ages above this are shown as this.
OLDEST = 90


def keyed_hash(text: Column, secret: str, purpose: str) -> Column:
    """SHA-256 over the text and the secret, nested so that a known hash can't be extended. Each purpose has hashes of its own."""
    key = F.lit(f"{secret}|{purpose}|")
    return F.sha2(F.concat(key, F.sha2(F.concat(key, text), 256)), 256)


def completed_years(born: Column, day: Column) -> Column:
    before_birthday = F.date_format(day, "MMdd") < F.date_format(born, "MMdd")
    return F.year(day) - F.year(born) - before_birthday.cast("int")


def research_encounters(enc: DataFrame, patients: DataFrame, secret: str) -> DataFrame:
    """Encounters with an admission time and a patient, without ids, names, places or true dates.

    ``patients`` has the ``dob`` per ``mpi_id``. All times of a patient are moved back by the same number of days, so the days
    between a patient's encounters stay true. The same secret gives the same rows again. The secret is part
    of the query's plan: keep event logs and plans as safe as the secret itself.
    """
    if not secret:
        raise ValueError("a secret is needed")
    rows = enc.filter(F.col("mpi_id").isNotNull() & F.col("admit_ts").isNotNull()).join(patients.select("mpi_id", "dob"), "mpi_id", "left")
    days = F.conv(F.substring(keyed_hash(F.col("mpi_id"), secret, "days"), 1, 12), 16, 10).cast("long") % MOST_DAYS + 1
    day = 86_400 * 1_000_000
    return rows.select(
        keyed_hash(F.col("mpi_id"), secret, "patient").alias("patient_token"),
        F.timestamp_micros(F.unix_micros("admit_ts") - days * day).alias("admit_shifted"),
        F.timestamp_diff("MINUTE", F.col("admit_ts"), F.col("discharge_ts")).alias("stay_minutes"),
        F.least(completed_years(F.col("dob"), F.to_date("admit_ts")), F.when(F.col("dob").isNotNull(), F.lit(OLDEST))).cast("int").alias("age"),
        "encounter_class", "source_system")
