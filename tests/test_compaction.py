"""Small files of a silver table merged, also after stops at any move."""

import pytest

from rookery.plans import jobs
from rookery.schemas import GAME_FIELDS, GAMES
from rookery.session import run_dir
from rookery.sources import storage

DATES = {"2024.01.01": 25, "2024.01.02": 10, "": 3, None: 4, "~": 1}


def appended(spark, appends=4):
    """Made-up games, stored by several appends."""
    root = f"{run_dir(spark, 'compaction')}/silver"
    rows = [
        (n, month, *[date if name == "UTCDate" else f"{name}{n}" for name in GAME_FIELDS])
        for month in ("2024-01", "2024-02") for date, count in DATES.items() for n in range(count)
    ]
    for n in range(appends):
        games = storage.to_folders(spark.createDataFrame(rows[n::appends], GAMES).coalesce(1), "Month", "UTCDate")
        games.write.mode("append").partitionBy("Month", "UTCDate").parquet(root)
    return root, sorted(rows, key=repr)


def stored(spark, root):
    return sorted(map(tuple, jobs.read_silver(spark, root).select(*GAMES.fieldNames()).collect()), key=repr)


def test_each_date_has_as_few_files_as_it_needs(spark):
    root, rows = appended(spark)
    want = {(month, date): (n, -(-n // 10)) for month in ("2024-01", "2024-02") for date, n in DATES.items()}
    for _ in range(2):
        days = jobs.compact_silver_job(spark, root, 10).collect()
        assert {(d.Month, d.UTCDate): (d.games, d.files) for d in days} == want and len(days) == len(want)
        assert stored(spark, root) == rows
    assert len(storage.folders(spark, f"{root}/_replaced")) == 1  # the second run had nothing to do


@pytest.mark.parametrize("moves", [0, 1, 2, 3, 8])
def test_a_stopped_run_loses_and_doubles_nothing(spark, monkeypatch, moves):
    root, rows = appended(spark, 2)
    move, left = storage.move, [moves]

    def stopping(*args):
        if not left[0]:
            raise OSError("stopped by the test")
        left[0] -= 1
        move(*args)

    monkeypatch.setattr(storage, "move", stopping)
    with pytest.raises(OSError):
        jobs.compact_silver_job(spark, root, 100)
    monkeypatch.setattr(storage, "move", move)
    # A late game arrives before the next run.
    late = (99, "2024-01", *["2024.01.01" if name == "UTCDate" else "late" for name in GAME_FIELDS])
    storage.append_month(spark.createDataFrame([late], GAMES), root, "2024-01")
    days = jobs.compact_silver_job(spark, root, 100).collect()
    assert {d.files for d in days} == {1}
    assert stored(spark, root) == sorted([*rows, late], key=repr)
