"""Stable surrogate keys.

An id is the first 15 hex digits of the MD5 of the natural key's UTF-8 bytes, read as a
non-negative 60-bit integer. Every load computes the same id for the same key, so facts get
their foreign keys from expressions instead of lookups, and no sequence is shared between
writers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col

# Separator for composite natural keys; the unit separator does not occur in the texts.
KEY_SEPARATOR = "\x1f"


def surrogate_key(natural_key: Column | str) -> Column:
    return F.conv(F.substring(F.md5(col(natural_key)), 1, 15), 16, 10).cast("long")


def composite_key(*parts: Column | str) -> Column:
    return F.concat_ws(KEY_SEPARATOR, *[col(p) for p in parts])
