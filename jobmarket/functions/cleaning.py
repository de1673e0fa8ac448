"""Column expressions for the posting cleaning rules.

Each function maps raw column(s) to cleaned column(s) with native Spark expressions only.
Within a rule the first matching branch wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import WS, ascii_digits, col, strip_ws


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def location_city(location: Column | str) -> Column:
    """City of a raw location.

    NULL, '' or 'unknown' in any case (tested before stripping) gives 'Unknown'. A stripped
    value starting with 'remote' in any case gives 'Remote'. Otherwise the value is split on
    commas, each segment stripped, every 'egypt' segment dropped, and the last one left is
    the city; with none left, the stripped input is returned.

    Only the last remaining segment matters, so trailing 'egypt' segments are cut with one
    regex and the last segment of the rest is taken; if that segment is itself 'egypt', every
    segment was, and the stripped input is returned.
    """
    raw = col(location)
    s = strip_ws(raw)
    rest = F.regexp_replace(s, f"(?i)(?:{WS}*,{WS}*egypt)+{WS}*$", "")
    last = strip_ws(F.substring_index(rest, ",", -1))
    return (
        F.when(raw.isNull() | (raw == "") | (F.lower(raw) == "unknown"), F.lit("Unknown"))
        .when(F.startswith(F.lower(s), F.lit("remote")), F.lit("Remote"))
        .when(F.lower(last) == "egypt", s)
        .otherwise(last)
    )


_RANGE = rf"([0-9]+){WS}*-{WS}*([0-9]+)"
_PLUS = r"([0-9]+)\+"
_SINGLE = r"([0-9]+)"


def experience(exp: Column | str) -> Column:
    """Struct(experience_min, experience_max, experience_label) of an experience text.

    NULL, '' or, unstripped and in any case, 'not specified' / 'unknown' give
    (NULL, NULL, 'Not specified'). Then the first 'a - b' gives (a, b, 'a-b years'), else
    'a+' gives (a, NULL, 'a+ years'), else the first number gives (a, a, 'a years'), else
    (NULL, NULL, raw text). Labels hold the digits without leading zeros, so a number too
    large for an int still has its label.
    """
    raw = col(exp)
    t = ascii_digits(raw)
    first, second, plus, single = (F.regexp_replace(F.regexp_extract(t, rule, group), r"^0+(?=[0-9])", "") for rule, group in
                                   ((_RANGE, 1), (_RANGE, 2), (_PLUS, 1), (_SINGLE, 1)))
    ra, rb, pa, sa = (digits.try_cast("int") for digits in (first, second, plus, single))
    unspecified = raw.isNull() | (raw == "") | F.lower(raw).isin("not specified", "unknown")
    null_int = F.lit(None).cast("int")

    def parts(lo, hi, label):
        return F.struct(lo.alias("experience_min"), hi.alias("experience_max"), label.alias("experience_label"))

    return (
        F.when(unspecified, parts(null_int, null_int, F.lit("Not specified")))
        .when(t.rlike(_RANGE), parts(ra, rb, F.concat(first, F.lit("-"), second, F.lit(" years"))))
        .when(t.rlike(_PLUS), parts(pa, null_int, F.concat(plus, F.lit("+ years"))))
        .when(t.rlike(_SINGLE), parts(sa, sa, F.concat(single, F.lit(" years"))))
        .otherwise(parts(null_int, null_int, raw))
    )


def skills(items: Column | str) -> Column:
    """Strip and lower-case each skill, drop NULL and '' items and repeats, keeping the
    first occurrence's position. NULL gives []."""
    cleaned = F.transform(F.array_compact(F.coalesce(col(items), empty_strings())), lambda item: F.lower(strip_ws(item)))
    return F.array_distinct(F.array_remove(cleaned, ""))


_AGE = rf"([0-9]+){WS}*(day|week|month|hour)"


def days_ago(posted: Column | str) -> Column:
    """Whole days of a relative age: the first 'N day|week|month|hour' anywhere in the
    lower-cased text, times 1, 7, 30 or 0. No match gives NULL."""
    t = ascii_digits(F.lower(col(posted)))
    n = F.regexp_extract(t, _AGE, 1).try_cast("int")
    days = F.create_map(*map(F.lit, ("day", 1, "week", 7, "month", 30, "hour", 0)))
    return F.try_multiply(n, F.try_element_at(days, F.regexp_extract(t, _AGE, 2)))
