"""Slots, places and moves of records."""

import zlib

from pyspark.sql import functions as F

from rookery.llm import sharding
from tests.llm.rows import documents


def test_records_have_places_without_gaps_and_even_shards(spark):
    rows = [(i if i % 50 else None, (i * 37) % 500) for i in range(3000)] + [(5, 9)] * 20
    records = spark.createDataFrame(rows, "doc_id bigint, size bigint")
    placed, versions = sharding.shard_by_slots(spark, records, "doc_id", "size", 7)
    out = placed.collect()
    assert len(out) == len(rows)
    held = {}
    for r in out:
        held.setdefault(r.shard, []).append(r)
    assert sorted(held) == list(range(7))
    for own in held.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    sizes = [sum(r["size"] for r in own) for own in held.values()]
    assert max(sizes) - min(sizes) < 0.01 * max(sizes)
    assert versions.where("version = 1").count() == sharding.SLOTS


def test_rebalancing_moves_few_slots():
    first = [slot % 4 for slot in range(400)]
    sizes = [10] * 400
    sizes[4] = 300
    edited = sharding.rebalanced(first, sizes, 4)
    assert 0 < sum(a != b for a, b in zip(first, edited)) < 30


def test_empty_table(spark):
    records = spark.createDataFrame([], "doc_id bigint, size bigint")
    assert sharding.shard_by_slots(spark, records, "doc_id", "size", 3)[0].count() == 0


def test_a_stored_map_is_edited_for_new_records_and_shards(spark):
    rows = [(i, (i * 37) % 500 + 1) for i in range(3000)]
    records = spark.createDataFrame(rows, "doc_id bigint, size bigint")
    placed, first = sharding.shard_by_slots(spark, records, "doc_id", "size", 5, slots=512)
    before = {r.doc_id: r.shard for r in placed.collect()}
    more = records.unionByName(spark.range(3000, 3200).selectExpr("id AS doc_id", "id % 90 AS size"))
    for shards, most in ((5, 0.1), (6, 0.25), (4, 0.35)):
        placed, versions = sharding.shard_by_slots(spark, more, "doc_id", "size", shards, stored=first)
        out = placed.collect()
        moved = sum(before[r.doc_id] != r.shard for r in out if r.doc_id in before)
        sizes = [sum(r["size"] for r in out if r.shard == n) for n in range(shards)]
        assert moved < most * len(before) and max(sizes) < 1.02 * min(sizes) and len(out) == 3200
        assert {(r.version, r.n) for r in versions.groupBy("version").agg(F.count("*").alias("n")).collect()} == {
            (0, 512), (1, 512), (2, 512)}


def test_documents_without_text_have_a_place(spark, tmp_path):
    documents(spark, [None, "", "é", "same", "same"]).write.parquet(str(tmp_path / "documents.parquet"))
    out = {r.doc_id: r for r in sharding.shard_documents(spark, str(tmp_path)).collect()}
    assert [out[i]["size"] for i in range(5)] == [16, 16, 18, 20, 20]
    assert out[0].text_crc32 == 0 and out[3].text_crc32 == zlib.crc32(b"same")
