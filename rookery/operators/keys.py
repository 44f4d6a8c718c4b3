"""Month keys and the consolidated ID index.

A month's sample owns contiguous blocks of game numbers, one per event.  The
month keys record each block; the index gathers every month's block of an
event into one entry.  Both tables have one row per event and month, so they
stay small however many games a month holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery import schemas


def month_prefix(month: str) -> str:
    return f"{month}-"


def documents_of_month(docs: DataFrame, month: str) -> DataFrame:
    """Documents whose ``_id`` starts with ``<month>-``."""
    return docs.where(F.col("_id").startswith(month_prefix(month)))


def event_id_ranges(docs: DataFrame, month: str) -> DataFrame:
    """Least and greatest game number of each event in one month's documents."""
    return documents_of_month(docs, month).groupBy("Event").agg(
        F.min("NumericGameID").alias("MinGameID"),
        F.max("NumericGameID").alias("MaxGameID"),
    )


def range_keys(ranges: DataFrame, month: str) -> DataFrame:
    """Label each event's range with the month and ``<month>-<Event>``."""
    return ranges.select(
        "Event", "MinGameID", "MaxGameID",
        F.lit(month).alias("Month"),
        F.concat(F.lit(month_prefix(month)), F.col("Event")).alias("KeyID"),
    )


def game_keys(docs: DataFrame, month: str) -> DataFrame:
    """A month's documents with ``GameID`` and ``ID`` rebuilt as ``<month>-<n>``."""
    key = F.concat(F.lit(month_prefix(month)), F.col("NumericGameID").cast("string"))
    return documents_of_month(docs, month).select("_id", "NumericGameID", key.alias("GameID"), key.alias("ID"))


def nest_range(keys: DataFrame) -> DataFrame:
    """Fold ``MinGameID`` and ``MaxGameID`` into ``Range{Min, Max}``."""
    rng = F.struct(F.col("MinGameID").alias("Min"), F.col("MaxGameID").alias("Max"))
    return keys.select("Event", "Month", "KeyID", rng.alias("Range"))


def union_months(keys: DataFrame, new_keys: DataFrame, month: str) -> DataFrame:
    """Earlier months' keys with month ``month`` replaced by ``new_keys``."""
    kept = keys.where(F.col("Month") != F.lit(month))
    cols = schemas.MONTH_KEYS.fieldNames()
    return kept.select(*cols).unionByName(new_keys.select(*cols))


def consolidate_ranges(keys: DataFrame) -> DataFrame:
    """One index entry per event: its ranges in every month, ordered by month.

    An entry has one element per month, so the collected list grows with the
    number of months, not with games.
    """
    nested = nest_range(keys)
    entry = F.struct(F.col("Month"), F.col("Range"))
    return nested.groupBy("Event").agg(
        F.sort_array(F.collect_list(entry)).alias("GameIDs")
    ).select("Event", "GameIDs", F.col("Event").alias("ID"))


def range_consistency(keys: DataFrame) -> DataFrame:
    """Faults in each month's ranges: ``order``, ``start``, ``gap``,
    ``overlap`` and ``key``; a clean table gives no rows."""
    w = Window.partitionBy("Month").orderBy("MinGameID", "MaxGameID", "Event")
    prev_max = F.lag("MaxGameID").over(w)
    first = F.row_number().over(w) == 1
    checked = keys.select(
        "Month", "Event",
        F.array_compact(F.array(
            F.when(F.col("MinGameID") > F.col("MaxGameID"), F.lit("order")),
            F.when(first & (F.col("MinGameID") != 1), F.lit("start")),
            F.when(~first & (F.col("MinGameID") > prev_max + 1), F.lit("gap")),
            F.when(~first & (F.col("MinGameID") <= prev_max), F.lit("overlap")),
            F.when(~F.col("KeyID").eqNullSafe(F.concat(F.col("Month"), F.lit("-"), F.col("Event"))), F.lit("key")),
        )).alias("faults"),
    )
    return checked.select("Month", "Event", F.explode("faults").alias("fault"))


def index_coverage(month_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """How many numbers of each indexed range lead to a document of its event, to one of
    another event, or to none.

    Documents meet the ranges of their own month only, of which there are as many as events.
    """
    number = F.regexp_extract("_id", r"-(0|[1-9][0-9]*)\z", 1).try_cast("bigint")
    numbered = docs.select(
        F.regexp_extract("_id", r"^(.*)-", 1).alias("Month"), number.alias("n"), F.col("Event").alias("found")
    ).where(F.concat("Month", F.lit("-"), F.col("n").cast("string")) == F.col("_id"))
    ranges = month_keys.select("KeyID", "Event", "Month", "MinGameID", "MaxGameID")
    hits = numbered.join(ranges, "Month").where("n BETWEEN MinGameID AND MaxGameID").groupBy("KeyID").agg(
        F.count_if(F.col("found").eqNullSafe(F.col("Event"))).alias("documents"), F.count(F.lit(1)).alias("all"))
    size = F.greatest(F.col("MaxGameID").cast("bigint") - F.col("MinGameID") + 1, F.lit(0))
    return ranges.join(hits, "KeyID", "left").na.fill(0, ["documents", "all"]).select(
        "KeyID", "Event", "Month", "documents", (F.col("all") - F.col("documents")).alias("other_event"),
        (size - F.col("all")).alias("missing"))
