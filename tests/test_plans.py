"""Physical plans: no Python per row, one shuffle of the raw text, pushed filters."""

import re

import pytest

from rookery.operators import records, sampling
from rookery.plans import table_queries as q
from rookery.sources.tables import read_pgn_lines, read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "parse_games", "curate_games", "top_openings", "top_players", "number_games",
    "sample_stratified_exact", "dedupe_games", "archive_inventory", "validate_games",
])
def test_no_python_in_plans(spark, data_dir, name):
    text = plan_text(getattr(q, name)(spark, f"{data_dir}/sf0.001"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_parse_shuffles_raw_text_once(spark, data_dir):
    df = records.parse_games(read_pgn_lines(spark, f"{data_dir}/sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The lines are read once and shuffled once, by the block each line's
    # record opens in; the small block table is read from where it was written.
    assert final.count("pgn_lines.parquet") == 1
    assert final.count("Exchange hashpartitioning(dest_path") == 1
    assert "BroadcastHashJoin" in final


def test_curation_filters_reach_the_scan(spark, data_dir):
    from rookery.operators import curate

    df = curate.curate_games(read_table(spark, f"{data_dir}/sf0.001", "games"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    assert "StringContains(Moves,eval)" in text


def test_exact_sample_drops_rows_before_the_shuffle(spark, data_dir):
    from rookery.operators import curate

    cur = curate.curate_games(read_table(spark, f"{data_dir}/sf0.001", "games"))
    ranked = plan_text(sampling.sample_stratified_exact(cur, 5, 20)).split("Window [row_number", 1)[1]
    below = ranked.split("Exchange hashpartitioning(Event", 1)[1]
    assert re.search(r"_range#\d+ <= _last#\d+", below.split("Exchange", 1)[0])


def test_bernoulli_sample_shuffles_hashes_not_movetext(spark):
    from tests.test_sampling import cells_df

    text = plan_text(sampling.sample_stratified_bernoulli(cells_df(spark, {("A", 600): 5}), 1, 20))
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*Moves", text)


def test_top_openings_by_band_limits_per_task(spark, data_dir):
    text = plan_text(q.top_openings_by_band(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in text
