"""Splitting one CSV line into fields with JVM regular expressions.

Rules: split at commas; a field that starts with a double quote runs to its closing
quote, ``""`` inside it is one quote, the enclosing quotes are dropped and any text
after the closing quote is kept; quotes elsewhere are literal. An unclosed quote runs
to the end of the line. Fields are then stripped of white space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions.text import strip_ws

# One field after its leading comma: a quoted field (with doubled quotes and an
# optional tail after the closing quote) or a run of non-commas.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+(?:"[^,]*+)?+|[^,]*+)'
_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?$'


def split_fields(line: Column) -> Column:
    """array<string> of the raw (still quoted) fields of a line; lines without quotes need no regular expression."""
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ","))


def field_value(raw: Column) -> Column:
    """Unquote and strip one raw field; NULL stays NULL (a missing trailing field)."""
    unquoted = F.concat(F.replace(F.regexp_extract(raw, _QUOTED, 1), F.lit('""'), F.lit('"')),
                        F.regexp_extract(raw, _QUOTED, 2))
    return strip_ws(F.when(raw.startswith('"'), unquoted).otherwise(raw))


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")
