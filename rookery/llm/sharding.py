"""Shards made of fixed virtual slots, balanced by size.

A record's slot is a hash of its key and never changes.  A small map, stored in
versions, says which shard holds each slot; rebalancing edits the map, so only
the records of moved slots change shard.
"""

from __future__ import annotations

import bisect
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery.llm.common import read_table, written

# Slots of a map.  The map and the bytes per slot have this many rows for any
# input, so they are small enough for the driver and for broadcasting.
SLOTS = 8192


def rebalanced(shard_of: list[int], sizes: list[int], shards: int) -> list[int]:
    """Edit a slot-to-shard map until moving a slot no longer evens the shards out.

    Slots of shards that are no more go to the emptiest shards first, largest slots first.
    Each step moves, from the fullest shard to the emptiest, the slot that comes
    nearest to halving their difference.
    """
    shard_of = list(shard_of)
    load = [0] * shards
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for slot, shard in enumerate(shard_of):
        if shard < shards:
            load[shard] += sizes[slot]
    for slot in sorted((s for s, shard in enumerate(shard_of) if shard >= shards), key=lambda s: -sizes[s]):
        shard_of[slot] = load.index(min(load))
        load[shard_of[slot]] += sizes[slot]
    for slot, shard in enumerate(shard_of):
        if sizes[slot]:
            held[shard].append((sizes[slot], slot))
    for slots in held:
        slots.sort()
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        near = bisect.bisect(held[full], (gap // 2, len(sizes)))
        fits = [x for x in held[full][max(0, near - 1) : near + 1] if x[0] < gap]
        if not fits:
            return shard_of
        size, slot = moved = min(fits, key=lambda x: abs(gap - 2 * x[0]))
        held[full].remove(moved)
        bisect.insort(held[empty], moved)
        load[full] -= size
        load[empty] += size
        shard_of[slot] = empty


def map_table(spark: SparkSession, versions: list[list[int]], first: int = 0) -> DataFrame:
    """Versions of a map, numbered from ``first``, as rows of (version, virtual_slot, shard)."""
    rows = F.from_json(F.lit(json.dumps(versions)), "array<array<int>>")
    return (
        spark.range(1)
        .select(F.posexplode(rows).alias("version", "shards"))
        .select((F.col("version") + first).alias("version"), F.posexplode("shards").alias("virtual_slot", "shard"))
    )


def latest_map(versions: DataFrame) -> tuple[int, list[int]]:
    """Number and shards by slot of a stored map's last version; it has a row for each slot."""
    last = versions.agg(F.max("version")).first()[0]
    rows = versions.where(F.col("version") == last).orderBy("virtual_slot").collect()
    if last is None or [r.virtual_slot for r in rows] != list(range(len(rows))):
        raise ValueError("the stored map does not hold every slot once")
    return last, [r.shard for r in rows]


def shard_by_slots(
    spark: SparkSession, records: DataFrame, key: str, size: str, shards: int, slots: int = SLOTS,
    stored: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``virtual_slot``, ``shard`` and ``slot`` to records, and return the map's versions.

    ``stored`` are the versions that an earlier call returned, read back from where they
    were saved: the last one is edited for the records and shards of now, so that few slots
    move, and added as a new version.  Its number of slots then takes the place of ``slots``.

    ``slot`` is the record's place in its shard, without gaps from 0, in order of
    virtual slot and key.  Records with a null key share one virtual slot; equal
    records take places of their own.  ``records`` should hold no long columns,
    as its rows are shuffled by virtual slot.
    """
    number, first = (0, [slot % shards for slot in range(slots)]) if stored is None else latest_map(stored)
    slots = len(first)
    rows = written(
        spark, records.withColumn("virtual_slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")),
        "shard-records",
    )
    totals = rows.groupBy("virtual_slot").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n"))
    sizes, counts = [0] * slots, [0] * slots
    for slot, total, n in totals.collect():  # as many rows as slots at most
        sizes[slot], counts[slot] = total or 0, n
    latest = rebalanced(first, sizes, shards)
    earlier = map_table(spark, [first]) if stored is None else stored.select("version", "virtual_slot", "shard")
    versions = written(spark, earlier.unionByName(map_table(spark, [latest], number + 1)), "shard-map")
    filled, before = [0] * shards, []
    for slot, shard in enumerate(latest):
        before.append(filled[shard])
        filled[shard] += counts[slot]
    places = map_table(spark, [before]).select("virtual_slot", F.col("shard").alias("_before"))
    current = versions.where(F.col("version") == number + 1).drop("version").join(F.broadcast(places), "virtual_slot")
    order = "PARTITION BY virtual_slot ORDER BY " + ", ".join(f"`{c}`" for c in records.columns)
    placed = rows.withColumn("_at", F.expr(f"row_number() OVER ({order})") - 1)
    return (
        placed.join(F.broadcast(current), "virtual_slot")
        .withColumn("slot", (F.col("_before") + F.col("_at")).cast("bigint"))
        .drop("_before", "_at"),
        versions,
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Spread all documents over 40 shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed, _ = shard_by_slots(spark, records, "doc_id", "size", 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
