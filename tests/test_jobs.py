"""Monthly jobs and table writes: reruns, switches, upserts and ledgers."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators import curate, documents, keys, records
from rookery.plans import jobs
from rookery.session import shared_dir
from rookery.sources.tables import read_table


@pytest.fixture()
def root(spark):
    return f"{shared_dir(spark)}/test-{uuid.uuid4().hex[:8]}"


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def stage_silver(spark, tables, root):
    return jobs.store_silver(read_table(spark, tables, "games"), f"{root}/silver")


def test_replace_month_is_idempotent_and_keeps_other_months(spark, tables, root):
    silver = stage_silver(spark, tables, root)
    lines = read_table(spark, tables, "pgn_lines")
    before = read_table(spark, tables, "games")
    first = rows(jobs.rebuild_month(spark, lines, silver, "2024-06"))
    second = rows(jobs.rebuild_month(spark, lines, silver, "2024-06"))
    assert first == second
    others = rows(before.where("Month <> '2024-06'").select(*schemas.GAMES.fieldNames()))
    assert [r for r in first if r[1] != "2024-06"] == others
    parsed = records.parse_games(jobs.lines_of_month(lines, "2024-06"))
    assert len([r for r in first if r[1] == "2024-06"]) == parsed.count()
    assert os.path.isdir(f"{silver.replace('file:', '')}/_replaced")


def test_append_month_adds_again(spark, tables, root):
    silver = stage_silver(spark, tables, root)
    lines = read_table(spark, tables, "pgn_lines")
    n0 = read_table(spark, tables, "games").count()
    added = records.parse_games(jobs.lines_of_month(lines, "2024-06")).count()
    assert jobs.rebuild_month(spark, lines, silver, "2024-06", append=True).count() == n0 + added
    assert jobs.rebuild_month(spark, lines, silver, "2024-06", append=True).count() == n0 + 2 * added


def doc(spark, ids, tag):
    rows = [tuple([i, i, n] + [tag] * 11 + [1, 1, tag, tag, 1, 1, 1, 1, "600", tag, tag])
            for n, i in enumerate(ids)]
    return spark.createDataFrame(rows, schemas.DOCUMENTS)


def test_upsert_inserts_replaces_and_deletes_nothing(spark):
    target = doc(spark, ["a", "b"], "old")
    batch = doc(spark, ["b", "c", "c"], "new")
    got = {r["_id"]: r.Event for r in documents.upsert_documents(target, batch).collect()}
    assert got == {"a": "old", "b": "new", "c": "new"}


def test_publish_stamps_and_switches(spark, root):
    target = doc(spark, ["a", "b"], "old")
    batch = doc(spark, ["b"], "new")
    now = dt.datetime(2024, 7, 1, 3, 0, tzinfo=dt.timezone.utc)
    out = {r["_id"]: r.Updated for r in jobs.publish_documents_job(spark, batch, target, f"{root}/docs", now).collect()}
    assert out == {"a": "old", "b": "30-06-2024 22:00:00"}
    again = jobs.publish_documents_job(spark, batch, target, f"{root}/docs", now)
    assert again.count() == 2


def test_upsert_leaves_other_months_alone(spark, root):
    held = doc(spark, ["2024-01-1", "2024-01-2", "2024-02-1"], "old")
    jobs.upsert_documents_job(spark, doc(spark, ["2024-02-2"], "new"), held, f"{root}/docs")
    local = f"{root}/docs".removeprefix("file:")
    before = {month: sorted(os.listdir(f"{local}/{month}")) for month in ("Month=2024-01", "Month=2024-02")}
    batch = doc(spark, ["2024-02-1", "2024-03-1", "2024-03-1"], "newer")
    got = jobs.upsert_documents_job(spark, batch, held, f"{root}/docs").collect()
    assert {r["_id"]: r.Event for r in got} == {
        "2024-01-1": "old", "2024-01-2": "old", "2024-02-1": "newer", "2024-02-2": "new", "2024-03-1": "newer"}
    assert len(got) == 5 and sorted(os.listdir(f"{local}/Month=2024-01")) == before["Month=2024-01"]
    assert sorted(os.listdir(f"{local}/Month=2024-02")) != before["Month=2024-02"]


@pytest.mark.parametrize("now,want", [
    (dt.datetime(2024, 7, 1, 3, 0, tzinfo=dt.timezone.utc), "30-06-2024 22:00:00"),
    (dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc), "15-01-2024 06:00:00"),
])
def test_updated_is_central_time(spark, now, want):
    assert spark.range(1).select(documents.updated_text(now).alias("u")).first().u == want


def test_key_index_and_backfill(spark, tables, root):
    docs = read_table(spark, tables, "game_docs")
    start = read_table(spark, tables, "month_keys")
    index = jobs.key_index_job(spark, docs, start, f"{root}/keys", "2024-06")
    written = jobs.read_month_keys(spark, f"{root}/keys")
    assert {r.Month for r in written.collect()} == {"2024-06"}
    entry = {r.Event: r.GameIDs for r in index.collect()}
    for months in entry.values():
        assert [m.Month for m in months] == sorted(m.Month for m in months)
    back = jobs.backfill_months(spark, docs, start, f"{root}/backfill")
    months = sorted({r[0] for r in docs.select(F.substring("_id", 1, 7)).collect()})
    new = None
    for m in months:
        part = keys.range_keys(keys.event_id_ranges(docs, m), m)
        new = part if new is None else new.unionByName(part)
    one_pass = keys.consolidate_ranges(start.where(~F.col("Month").isin(*months)).unionByName(new))
    assert rows(back) == rows(one_pass)


def test_resume_ingest_twice_adds_nothing(spark, tables, root):
    lines = read_table(spark, tables, "pgn_lines")
    done = read_table(spark, tables, "ingested_files")
    first = jobs.resume_ingest(spark, lines, done, f"{root}/ingest")
    done_paths = {r.path for r in done.collect()}
    assert first.count() > 0
    assert not {r.path for r in first.select("path").distinct().collect()} & done_paths
    second = jobs.resume_ingest(spark, lines, done, f"{root}/ingest")
    assert second.count() == 0


def test_a_stopped_ingest_neither_loses_nor_doubles_games(spark, tables, root, monkeypatch):
    lines = read_table(spark, tables, "pgn_lines").where("path LIKE '%2024-06%'")
    done = spark.createDataFrame([], schemas.INGESTED_FILES)

    def stopped(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.storage, "switch_in", stopped)
        with pytest.raises(OSError):
            jobs.resume_ingest(spark, lines, done, f"{root}/ingest")
    want = records.parse_games(lines).count()
    assert jobs.resume_ingest(spark, lines, done, f"{root}/ingest").count() == want > 0
    assert jobs.resume_ingest(spark, lines, done, f"{root}/ingest").count() == 0
    assert spark.read.parquet(f"{root}/ingest/runs/*/games").count() == want


def test_merge_new_games_rerun_adds_nothing(spark, tables, root):
    silver = stage_silver(spark, tables, root)
    lines = read_table(spark, tables, "pgn_lines")
    first = jobs.merge_new_games_job(spark, lines, silver)
    n_first = first.count()
    n_sites = first.where("Site IS NOT NULL").select("Site").distinct().count()
    base = read_table(spark, tables, "games").where("Site IS NOT NULL").select("Site").distinct().count()
    assert n_sites > base
    second = jobs.merge_new_games_job(spark, lines, silver)
    assert second.count() == n_first


def test_documents_json_round_trip(spark, tables):
    docs = read_table(spark, tables, "game_docs")
    by_id = {r["_id"]: r.asDict() for r in docs.collect()}
    for r in documents.documents_as_json(docs).collect():
        parsed = json.loads(r.doc)
        want = {k: v for k, v in by_id[r["_id"]].items() if v is not None}
        assert parsed == want
        assert list(parsed) == [c for c in schemas.DOCUMENT_COLUMNS if c in want]


def test_quiz_months_keep_curated_games_and_earlier_keys(spark, tables, root):
    lines = read_table(spark, tables, "pgn_lines")
    given = read_table(spark, tables, "month_keys")
    docs = read_table(spark, tables, "game_docs")
    now = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    for month in ("2024-07", "2024-08"):
        docs = jobs.run_month_quiz(spark, lines, given, docs, root, month, now, min_count=1)
    parsed = records.parse_games(jobs.lines_of_month(lines, "2024-07"))
    curated = rows(curate.curate_games(parsed).drop("GameID"))
    assert curated and rows(jobs.read_curated(spark, f"{root}/curated", "2024-07").drop("GameID")) == curated
    index = spark.read.schema(schemas.KEY_INDEX).json(f"{root}/gold/keys/_index").collect()
    months = {entry.Month for row in index for entry in row.GameIDs}
    assert months == {r.Month for r in given.select("Month").collect()} | {"2024-07", "2024-08"}
    sample = jobs.read_sample(spark, f"{root}/gold/sample", "2024-08").collect()
    published = {r["_id"]: r for r in docs.where("_id LIKE '2024-08-%'").collect()}
    assert sorted(published) == sorted(r.ID for r in sample) and sample
    assert all(published[r.ID].Moves == r.Moves and published[r.ID].Event == r.Event for r in sample)


def test_sampled_month_is_balanced_and_numbered(spark, tables, root):
    games = read_table(spark, tables, "games").where("Month = '2024-06'")
    sample = jobs.sample_month_job(spark, games, root, "2024-06", min_count=1, exact=True).collect()
    cells = {}
    for row in sample:
        cells.setdefault(row.Event, {}).setdefault(row.EloRange, []).append(row.NumericGameID)
    assert sorted(r.NumericGameID for r in sample) == list(range(1, len(sample) + 1)) and sample
    for bands in cells.values():
        assert len({len(ids) for ids in bands.values()}) == 1
        ids = sorted(sum(bands.values(), []))
        assert ids == list(range(ids[0], ids[-1] + 1))


def test_store_keeps_missing_and_empty_dates(spark, root):
    # Made-up games: an empty date, none, and one that looks like an escape.
    games = [(n, "2024-06", date, *[None] * 16) for n, date in enumerate(["", None, "~", "????.??.??"])]
    stored = jobs.store_silver(spark.createDataFrame(games, schemas.GAMES), f"{root}/silver")
    got = {r.GameID: r.UTCDate for r in jobs.read_silver(spark, stored, "2024-06").collect()}
    assert got == {0: "", 1: None, 2: "~", 3: "????.??.??"}
