"""Assignment of records to weighted shards by rendezvous hashing.

Every shard draws a score for a record from a hash of both, and the highest score wins. The
record's key and the shards alone decide, so a new shard only takes records into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.common import running_total


def shard_of(key: Column, weights: list[float], seed: int = 17) -> Column:
    """Number of the shard that ``key`` belongs to; shares follow ``weights``.

    A null key is a key like any other. A weight of 0 closes a shard.
    """
    def score(shard: int, weight: float) -> Column:
        # Uniform in (0, 1) from the top 52 bits; -weight / ln(u) is largest with a chance of weight / total.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed), F.lit(shard)), 12) + 0.5) / float(1 << 52)
        return F.struct((F.lit(-float(weight)) / F.log(unit)).alias("score"), F.lit(shard).alias("shard"))

    open_shards = [(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    if not open_shards:
        raise ValueError("at least one shard needs a weight above 0")
    return F.array_max(F.array(*[score(*x) for x in open_shards])).getField("shard")


def assign_shards(records: DataFrame, key_col: str, weights: list[float], order: list[str] | None = None) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, the record's place in its shard, gapless from 0.

    Places follow a hash order that ``key_col`` and the further columns in ``order`` fix.
    Records that repeat in all of these get neighbouring places. Columns of ``records`` with these
    two names are replaced.
    """
    by = [F.col(name).alias(f"order_{i}") for i, name in enumerate([key_col, *(order or [])])]
    placed = records.select(F.struct("*").alias("row"), *by, shard_of(F.col(key_col), weights).alias("shard"))
    numbered = running_total(placed, "shard", [f"order_{i}" for i in range(len(by))], F.lit(1).cast("long"), "slot")
    return numbered.select(*[F.col(f"row.`{name}`") for name in records.columns if name not in ("shard", "slot")], "shard", "slot")
