"""Keyed game documents: mapping, time stamps, JSON and upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery import schemas
from rookery.operators.keys import documents_of_month

# Documents show their update time in US Central time, daylight saving observed.
UPDATED_ZONE = "America/Chicago"
UPDATED_FORMAT = "dd-MM-yyyy HH:mm:ss"


def _instant(now: dt.datetime | str) -> F.Column:
    """A UTC instant as a timestamp literal."""
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    text = now.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(text))


def updated_text(now: dt.datetime | str) -> F.Column:
    """``now`` in US Central time as ``dd-MM-yyyy HH:mm:ss``.

    The session time zone is UTC, so the instant is shifted to Central wall
    time before formatting.
    """
    return F.date_format(F.from_utc_timestamp(_instant(now), UPDATED_ZONE), UPDATED_FORMAT)


def stamp_updated(docs: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Every document with ``Updated`` set to ``now``."""
    return docs.withColumn("Updated", updated_text(now))


def to_documents(numbered: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Numbered curated games as the 25 document fields, keyed by ``_id``."""
    return numbered.select(
        F.col("ID").alias("_id"),
        *[c for c in schemas.DOCUMENT_COLUMNS[1:] if c not in ("EloRange", "Updated")],
        F.col("EloRange").cast("string").alias("EloRange"),
        updated_text(now).alias("Updated"),
    ).select(*schemas.DOCUMENT_COLUMNS)


def upsert_documents(target: DataFrame, batch: DataFrame, key: str = "_id") -> DataFrame:
    """Insert new keys, replace matching ones, delete nothing.

    Repeats of a key in the batch are identical, so one is kept.  The anti
    join keeps target rows the batch does not touch; AQE broadcasts the batch
    keys when their measured size is small and splits a skewed key otherwise.
    """
    cols = target.columns
    fresh = batch.select(*cols).dropDuplicates([key])
    untouched = target.join(fresh.select(key), key, "left_anti")
    return untouched.unionByName(fresh)


def stale_documents(docs: DataFrame, batch: DataFrame, month: str) -> DataFrame:
    """A month's documents that an upsert of ``batch`` would leave untouched."""
    month_docs = documents_of_month(docs, month)
    return month_docs.join(batch.select("_id"), "_id", "left_anti").select("_id", "NumericGameID", "Updated")


def documents_as_json(docs: DataFrame) -> DataFrame:
    """Each document as one JSON object; NULL fields are left out."""
    return docs.select("_id", F.to_json(F.struct(*schemas.DOCUMENT_COLUMNS)).alias("doc"))


def document_changes(target: DataFrame, batch: DataFrame, key: str = "_id") -> DataFrame:
    """What publishing ``batch`` would do to each of its documents: ``new``, ``changed`` with
    the names of the ``fields`` that differ, or ``same``.

    ``Updated`` is stamped anew by every publishing, so it is not compared.
    """
    compared = [c for c in target.columns if c not in (key, "Updated")]
    fresh = batch.dropDuplicates([key]).select(key, F.struct(*compared).alias("new"))
    held = target.select(key, F.struct(*compared).alias("old"))
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in compared)))
    found = fresh.join(held, key, "left")
    fields = F.when(F.col("old").isNull(), F.array().cast("array<string>")).otherwise(differing)
    change = F.when(F.col("old").isNull(), "new").when(F.size(fields) > 0, "changed").otherwise("same")
    return found.select(key, change.alias("change"), fields.alias("fields"))
