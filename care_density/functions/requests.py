"""Reading the lookup server's request targets.

A target looks like ``/1a&ZIP``, ``/1b&ZIP``, ``/2a&ZIP&SPECIALTY`` or
``/2b&ZIP&SPECIALTY``.  The server slices it as raw text: nothing is
URL-decoded, trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTES = ("1a", "1b", "2a", "2b")
ZIP_ROUTES = ("1a", "1b")
SPECIALTY_ROUTES = ("2a", "2b")


def route(path: Column) -> Column:
    """'1a', '1b', '2a' or '2b' when the path starts with '/<route>&'; else null."""
    code = F.regexp_extract(path, r"^/(1a|1b|2a|2b)&", 1)
    return F.when(code != "", code)


def target_fields(path: Column) -> tuple[Column, Column, Column]:
    """(route, zipcode, specialty) as the server reads them."""
    r = route(path)
    rest = F.substring(path, 5, 1 << 30)
    amp = F.instr(rest, "&")
    zipcode = (F.when(r.isin(*ZIP_ROUTES), rest)
               .when(r.isin(*SPECIALTY_ROUTES) & (amp > 0), F.substring(rest, F.lit(1), amp - 1)))
    specialty = F.when(r.isin(*SPECIALTY_ROUTES) & (amp > 0),
                       F.substring(rest, amp + 1, F.lit(1 << 30)))
    return r, zipcode, specialty


def percent_decode(c: Column) -> Column:
    """Replace each '%' + two hex digits by that byte and read the bytes as UTF-8.

    '+' stays '+', and a '%' without two hex digits stays as it is.  Values
    whose bytes are not valid UTF-8 give null.
    """
    escaped = F.regexp_replace(F.regexp_replace(c, "%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    # Bytes that are not UTF-8 decode to U+FFFD; so the value is valid if it has no
    # more of them than were sent, as a character or as its three bytes.
    decoded = F.try_url_decode(escaped)
    sent = F.regexp_count(c, F.lit("(?i)\uFFFD|%EF%BF%BD"))
    return F.when(F.regexp_count(decoded, F.lit("\uFFFD")) <= sent, decoded)
