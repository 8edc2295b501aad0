"""Stable placement of rows on shards through a permutation-filled table.

Every shard ranks all slots of a prime-sized table in its own order.  Shards
take turns, each claiming the best-ranked slot that is still free, until the
table is full.  A row's key hashes to a slot, and the slot names the shard.
Shard sizes differ by one slot at most, and when a shard is removed or added,
few slots besides its own change hands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carryover.llm.tables import read_table

#: Largest table that may be broadcast; about 20 MB in memory.
MAX_SLOTS = 1 << 20


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def fill_slots(shards: Sequence[str], size: int) -> list[int]:
    """The shard number that owns each slot.

    A shard's preference order starts at one slot and steps by a fixed
    distance; as ``size`` is prime, it visits every slot.
    """
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shard names must be given and differ")
    if not _is_prime(size) or not len(shards) <= size <= MAX_SLOTS:
        raise ValueError(f"size must be a prime from the number of shards to {MAX_SLOTS}")
    place, step = [], []
    for shard in shards:
        digest = hashlib.sha256(shard.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % size)
        step.append(int.from_bytes(digest[8:16], "big") % (size - 1) + 1 if size > 2 else 1)
    owner = [-1] * size
    free = size
    while free:
        for i in range(len(shards)):
            slot = place[i]
            while owner[slot] >= 0:
                slot = (slot + step[i]) % size
            owner[slot], place[i] = i, (slot + step[i]) % size
            free -= 1
            if not free:
                break
    return owner


def place_rows(df: DataFrame, key: str, shards: Sequence[str], size: int = 65537) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row.

    Rows with equal keys share a shard.  A NULL key says nothing about where
    a row belongs, so such rows are placed by a hash of the whole row and
    spread over all shards.  Columns already called ``slot`` or ``shard`` are
    replaced.
    """
    others = [c for c in df.columns if c.lower() not in ("slot", "shard")]
    rows = df.select(
        *[df[f"`{c}`"] for c in others],
        F.pmod(F.when(df[f"`{key}`"].isNull(), F.xxhash64(*[df[f"`{c}`"] for c in df.columns]))
               .otherwise(F.xxhash64(df[f"`{key}`"])), F.lit(size)).cast("int").alias("slot"))
    table = df.sparkSession.createDataFrame(
        [(slot, shards[i]) for slot, i in enumerate(fill_slots(shards, size))],
        "slot int, shard string")
    # at most MAX_SLOTS rows, whatever the size of the data
    return rows.join(F.broadcast(table), "slot").select(*[f"`{c}`" for c in others], "slot", "shard")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place every document, with all its columns, on one of 256 training shards
    by its id."""
    return place_rows(read_table(spark, source_dir, "documents"), "doc_id", [f"shard-{i:03d}" for i in range(256)])
