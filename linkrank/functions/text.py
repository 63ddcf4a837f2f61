"""Text and date expressions used when reading and reporting link data.

Every helper returns a ``Column`` built from Spark built-ins, so it runs inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate tokens of a URL edge line:
# space, TAB, LF, VT, FF and CR, as a Java regex character class body.
# The no-break space U+00A0 is deliberately not among them.
ASCII_WHITESPACE = " \\t\\n\\x0B\\f\\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case the ASCII letters A-Z only, leaving every other character as is."""
    return F.translate(_col(c), string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column | str) -> Column:
    """Host of a URL: the text after its first '://' up to '/', '?', '#' or the end.

    ASCII letters are lower-cased. A URL without '://' or with an empty host
    yields null.
    """
    host = F.regexp_extract(_col(url), "://([^/?#]*)", 1)
    return F.when(host != "", ascii_lower(host))


def _pieces(text: Column, pattern: str, change) -> Column:
    """``text`` cut into the matches of ``pattern``, which cover all of it, with each one changed."""
    return F.array_join(F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), change), "")


def merged_url(url: Column | str) -> Column:
    """One spelling for URLs that differ only in ways that never matter.

    The fragment goes, scheme and host are in lower case (ASCII letters) with a
    '/' after them, non-ASCII characters become the %XX of their UTF-8 bytes, and
    the digits of every %XX are upper-case. A merged URL stays as it is.
    """
    whole = F.regexp_extract(_col(url), "(?s)^[^#]*", 0)
    site = F.regexp_extract(whole, "(?s)^(?:(?!://).)*://[^/?]+", 0)
    rest = F.substring(whole, F.length(site) + 1, F.length(whole))
    merged = F.when(site == "", whole).otherwise(
        F.concat(ascii_lower(site), F.when(rest.startswith("/"), "").otherwise("/"), rest))
    encoded = _pieces(merged, r"[\x00-\x7F]+|[^\x00-\x7F]+", lambda p: F.when(
        p.rlike(r"^[\x00-\x7F]"), p).otherwise(F.regexp_replace(F.hex(p), "(..)", "%$1")))
    merged = F.when(merged.rlike(r"[^\x00-\x7F]"), encoded).otherwise(merged)
    upper = _pieces(merged, "%[0-9A-Fa-f]{2}|[^%]+|%", lambda p: F.when(p.rlike("^%.."), F.upper(p)).otherwise(p))
    return F.when(merged.contains("%"), upper).otherwise(merged)


def crawl_day(file: Column | str) -> Column:
    """The crawl day written as 'day=YYYY-MM-DD' in a file name, as a DATE;
    null if there is none or it is no date of the calendar.

    A cast reads such a date several times as fast as a date format does."""
    return F.regexp_extract(_col(file), "day=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1).try_cast("date")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def java_number_text(x: Column | str) -> Column:
    """A rank as the JVM prints it: the shortest digits that read back to the same
    value, '.0' on whole numbers and E notation at 1e7 and above or below 1e-3
    ('0.9149999999999999', '1.255', '1.0E7'). FLOAT columns print as 32-bit.

    From 1e7 on, some JVMs print more digits of a 32-bit number than it takes, so
    there rising digit counts are tried until one reads back to the same number.
    """
    value = _col(x)
    wide = value.cast("double")
    exponent = F.floor(F.log10(F.abs(wide))).cast("int")
    text = value.cast("string")
    for digits in range(9, 0, -1):
        unit = F.pow(F.lit(10.0), exponent - digits + 1)
        whole = F.rint(F.abs(wide) / unit)
        places = whole.cast("bigint").cast("string")
        rest = F.regexp_replace(F.substring(places, 2, 9), "0+$", "")
        shortest = F.concat(
            F.when(wide < 0, "-").otherwise(""), F.substring(places, 1, 1), F.lit("."),
            F.when(rest == "", "0").otherwise(rest), F.lit("E"), (exponent + F.length(places) - digits).cast("string"),
        )
        text = F.when((whole * unit).cast("float") == F.abs(value), shortest).otherwise(text)
    large = (F.typeof(value) == "float") & (F.abs(wide) >= 1e7) & (F.abs(wide) < float("inf"))
    return F.when(large, text).otherwise(value.cast("string"))


def report_line(id_col: Column | str, rank_col: Column | str) -> Column:
    """'<id> has rank: <rank>.', the one-line report of a ranked page."""
    return F.concat(
        _col(id_col).cast("string"), F.lit(" has rank: "), java_number_text(rank_col), F.lit(".")
    )
