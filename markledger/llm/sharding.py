"""Rendezvous hashing of records onto weighted shards, in built-in functions only.

Every shard draws a lot for every key, and the key goes to the best lot. No lot depends on the other shards,
so adding or enlarging a shard only moves records into it, and removing one only moves its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.operators.joins import lookup
from markledger.operators.numbering import assign_sequential_ids
from markledger.sources.scratch import materialize

Shards = int | Mapping[int, float]

_FRACTION_BITS = 52


def _weights(shards: Shards) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    return weights


def shard_for_key(key: Column | str, shards: Shards) -> Column:
    """The shard of a key. A shard's expected share of the keys is its share of the weights.

    Keys are compared as text, so widening their type moves nothing. All null keys go to one shard.

    Args:
        shards: A number of equal shards, counted from 0, or a weight by shard number.
    """
    table = ", ".join(
        f"({no:d} AS shard, {float(weight)}D AS weight)"
        for no, weight in _weights(shards).items()
    )
    key_hash = F.xxhash64((F.col(key) if isinstance(key, str) else key).cast("string"))

    def lot(candidate: Column) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(key_hash, candidate["shard"]), 64 - _FRACTION_BITS
        )
        waiting_time = -F.ln((bits + 0.5) / 2.0**_FRACTION_BITS) / candidate["weight"]
        return F.struct(
            waiting_time.alias("waiting_time"), candidate["shard"].alias("shard")
        )

    return F.array_min(F.transform(F.expr(f"array({table})"), lot))["shard"]


def assign_shards(records: DataFrame, key: str, shards: Shards) -> DataFrame:
    """Add each record's ``shard`` and its ``slot`` there, counted from 0 in the order of the keys.

    No shard passes through one task: records are numbered in sorted ranges, and each shard's first number is
    subtracted. Null keys take the first slots of their shard, and records with equal keys take adjacent ones.
    Every row is kept; columns named ``shard`` or ``slot`` are replaced.
    """
    placed = records.select(
        shard_for_key(key, shards).alias("shard"),
        F.col(key).alias("key"),
        F.struct("*").alias("row"),
    )
    numbered = assign_sequential_ids(placed, "number", ["shard", "key"])
    firsts = materialize(
        numbered.groupBy("shard").agg(F.min("number").alias("first")), "shard-starts"
    )
    kept = [
        F.col("row")[name].alias(name) for name in records.drop("shard", "slot").columns
    ]
    return lookup(numbered, firsts, "shard").select(
        *kept, "shard", (F.col("number") - F.col("first")).alias("slot")
    )


def find_moved_records(
    records: DataFrame, key: str, before: Shards, after: Shards
) -> DataFrame:
    """The records that a change of shards or weights moves, with ``from_shard`` and ``to_shard``."""
    both = records.withColumns(
        {
            "from_shard": shard_for_key(key, before),
            "to_shard": shard_for_key(key, after),
        }
    )
    return both.where(F.col("from_shard") != F.col("to_shard"))
