"""Clinical analytics on Spark.

Turns landed health records (CSV extracts, HL7 v2 messages, C-CDA XML documents)
into bronze, silver and gold tables: conformed patients, encounters, allergies and
immunizations, and the readmission, post-discharge follow-up, adverse drug event,
medication error and immunization coverage measures.

Every job is a function from DataFrames to a DataFrame, so Catalyst plans the whole
chain from raw lines to KPI as one query.
"""

__version__ = "0.1.0"
