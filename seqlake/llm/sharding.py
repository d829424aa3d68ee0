"""Weighted rendezvous hashing of records to shards, using only built-in DataFrame functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from seqlake.operators.skew import with_preceding_aggregates

_DRAW_BITS = 52


def rendezvous_shard(
    key: str | Column, weights: Sequence[float], seed: int = 0
) -> Column:
    """Return the index of the shard with the highest rendezvous score for a key.

    Each shard scores `weight / -ln(u)`, where `u` is a uniform value hashed from the key and shard
    index, so it receives keys in proportion to its weight (Schindelhauer and Schomaker, "Weighted
    Distributed Hash Tables", 2005). A score is independent of the other shards, so adding a shard
    or raising its weight only moves records into it, and setting its weight to 0 only moves
    records out of it.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Shard weights must be finite and not negative, and one must be positive."
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), key, shard), 64 - _DRAW_BITS)
        uniform = (bits + 0.5) / 2.0**_DRAW_BITS
        return struct((weight / -ln(uniform)).alias("bid"), shard.alias("shard"))

    return array_max(transform(lit([float(w) for w in weights]), score_shard))["shard"]


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard` and `slot`, a gapless 0-based index within the shard in seeded random order.

    Records with the same key, including null, get the same shard but distinct slots. Slots are
    computed over evenly sized range partitions, so no single task has to process a whole shard.
    """
    sharded = records.drop("slot").withColumn(
        "shard", rendezvous_shard(key, weights, seed)
    )
    row_hash = xxhash64(to_json(struct(*(f"`{name}`" for name in sharded.columns))))
    sort_keys = [xxhash64(lit(seed), key), row_hash]
    numbered = with_preceding_aggregates(
        sharded, "shard", sort_keys, slot=(F.sum, lit(1))
    )
    return numbered.withColumn("slot", coalesce("slot", lit(0)))
