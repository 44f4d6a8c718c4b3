"""Games written as PGN text and parsed again."""

from rookery.plans import jobs
from rookery.schemas import GAME_FIELDS, GAMES
from rookery.session import run_dir
from rookery.sources.game_files import parse_game_files
from rookery.sources.tables import read_table


def fields(df):
    return sorted(map(tuple, df.select("Month", *GAME_FIELDS).collect()), key=repr)


def test_texts_parse_back_to_the_same_games(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        games = read_table(spark, f"{data_dir}/{scale}", "games")
        out = run_dir(spark, "export")
        texts = jobs.export_pgn_job(spark, games, out)
        assert texts.count() == games.count()
        assert fields(parse_game_files(spark, f"{out}/pgn")) == fields(games)


def test_odd_games(spark):
    """Made-up games: each field odd in turn."""
    plain = dict.fromkeys(GAME_FIELDS, "x") | {"GameID": 1, "Month": "2024-01", "Moves": "1. e4 1-0", "Result": "1-0"}
    kept = [
        plain, plain, plain | {"Moves": None}, plain | {"Moves": None, "Result": None}, plain | {"Moves": "1. e4 {a} "},
        plain | {"White": 'a "b" \\" c', "Black": "", "Opening": " \r\t"}, plain | {"Month": "2024-02", "Moves": "1. e4 {a}*"},
        {name: None for name in GAME_FIELDS} | {"GameID": None, "Month": "late", "Event": ""},
    ]
    lost = [plain | {"Event": None}, plain | {"Month": None}, plain | {"White": "a\nb"}, plain | {"Moves": "e4 1-0"}]
    rows = [tuple(row[name] for name in GAMES.fieldNames()) for row in kept + lost]
    games, out = spark.createDataFrame(rows, GAMES), run_dir(spark, "export")
    texts = jobs.export_pgn_job(spark, games, out)
    assert texts.count() == len(kept)
    assert fields(parse_game_files(spark, f"{out}/pgn")) == fields(spark.createDataFrame(rows[: len(kept)], GAMES))
    assert fields(spark.read.parquet(f"{out}/rejects/*")) == fields(spark.createDataFrame(rows[len(kept) :], GAMES))
    first = texts.where("Month = 'late'").first().pgn
    assert first == '[Event ""]\n\n*\n\n'
    assert jobs.export_pgn_job(spark, games.limit(0), run_dir(spark, "export")).count() == 0
