"""String expressions shared by every cleaning rule.

Spark's ``trim`` removes only spaces and Java's ``\\d`` only ASCII digits, while the
cleaning rules strip any Unicode white space and read any Unicode decimal digit. These
helpers give the Unicode behaviour with native expressions, so they stay in codegen.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as a Java regex class: the White_Space property plus the four
# information separators U+001C..U+001F, which Python's str.strip also removes.
WS = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"
WS_CHARS = "".join(chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace())  # the same as characters


def _digit_tables() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit, and its ASCII value, built from the
    Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _digit_tables()


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; NULL stays NULL."""
    return F.btrim(col(c), F.lit(WS_CHARS))


def ascii_digits(c: Column | str) -> Column:
    """Map every Unicode decimal digit to its ASCII digit, so ``[0-9]`` and integer
    casts see the same numbers Python's ``\\d`` and ``int`` would."""
    c = col(c)
    # Looking up every character is slow, and few texts hold any that comes after the first of these digits.
    return F.when(c.rlike(f"[^\\x00-\\x{{{ord(DIGITS_FROM[0]) - 1:x}}}]"), F.translate(c, DIGITS_FROM, DIGITS_TO)).otherwise(c)


def blank_to(c: Column | str, default: str) -> Column:
    """NULL or '' becomes ``default``."""
    c = col(c)
    return F.when(c.isNull() | (c == ""), F.lit(default)).otherwise(c)


def keyword_slug(c: Column | str) -> Column:
    """Keyword slug: lower-case, each run outside ``a-z0-9`` becomes one '_', then '_'
    trimmed at both ends. A blank keyword becomes 'unknown'; the slug itself may be ''."""
    c = col(c)
    slug = F.btrim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", "_"), F.lit("_"))
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(slug)


def after_last_slash(c: Column | str) -> Column:
    """The part of a path after its last '/' (the whole text when there is none)."""
    return F.regexp_extract(col(c), r"([^/]*)$", 1)


def iso_instant(c: Column | str) -> Column:
    """Parse ISO-8601 text with an offset into a timestamp; anything else gives NULL."""
    c = col(c)
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$")
    return F.when(ok, F.try_to_timestamp(c))


def iso_date(c: Column | str) -> Column:
    """The calendar date written in ISO-8601 text (its first 10 characters), with no
    zone conversion; NULL when the text is not valid ISO-8601."""
    c = col(c)
    ok = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}(:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$")
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    return F.when(ok, day)
