"""Text clean-up expressions, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII white space, the information
# separators and the Unicode space characters.
_WS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
       "\u2028\u2029\u202f\u205f\u3000")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip``."""
    return F.btrim(c, F.lit(_WS))


def blank_to_null(c: Column) -> Column:
    """NULL for NULL, empty or white-space-only text; otherwise the trimmed text."""
    t = F.trim(c)
    return F.when(t != "", t)


def nvl_unknown(c: Column) -> Column:
    """Trimmed text, with NULL or blank shown as 'Unknown'."""
    return F.coalesce(blank_to_null(c), F.lit("Unknown"))


def is_blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def real_value(c: Column) -> Column:
    """NULL for NULL, blank or the 'Unknown' placeholder."""
    t = F.trim(c)
    return F.when((t != "") & (F.upper(t) != "UNKNOWN"), c)


def md5_of(*parts: Column, sep: str = "") -> Column:
    """Lower-case MD5 hex of the parts joined by ``sep``, NULL parts read as ''."""
    return F.md5(F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def source_fallback_id(mpi: Column, raw_id: Column, prefix: str | None) -> Column:
    """Master id when linked; else ``prefix-<id>`` (or the raw id); NULL without an id."""
    rid = blank_to_null(raw_id)
    fallback = F.concat(F.lit(prefix), rid) if prefix else rid
    return F.coalesce(mpi, fallback)
