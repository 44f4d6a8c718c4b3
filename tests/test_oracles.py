"""Each query compared with its DuckDB statement on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys."""

import pytest

from rookery.plans import table_queries
from rookery.plans.sql import load_all
from tests.frames import diff, duck_rows, same_rows, spark_rows

TABLES = ["pgn_lines", "games", "month_keys", "game_docs", "doc_updates", "ingested_files"]
STATEMENTS = load_all()
NAMES = sorted(n for n in STATEMENTS if hasattr(table_queries, n))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_dir, name, scale):
    tables = f"{data_dir}/{scale}"
    got_cols, got = spark_rows(getattr(table_queries, name)(spark, tables))
    want_cols, want = duck_rows(STATEMENTS[name], tables, TABLES)
    assert got_cols == want_cols
    assert same_rows(got, want), diff(got, want)
