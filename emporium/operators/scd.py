"""Slowly changing dimensions over a change stream, without MERGE.

Versions of a key are ordered by the *sequence* ``(_ingested_at, _source_file,
_line_number)``: the time the file was picked up, then the file path as text,
then the line's position in its file. Order comes from these values, never from
arrival, so a state that lands late is placed where its sequence puts it.

- :func:`latest_per_key` (SCD type 1) keeps the whole row of the greatest
  sequence per key; nothing is merged from other versions.
- :func:`history` (SCD type 2) keeps one version per key and ``_ingested_at``
  (the last by file and line) with ``[__START_AT, __END_AT)`` intervals that
  are disjoint and contiguous, exactly one open per key.

Both shuffle once, on the key. A key's versions are few, so no key is hot here
even when one customer owns a large share of the orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.calendar import utc_timestamp

SEQUENCE = ("_ingested_at", "_source_file", "_line_number")
START, END = "__START_AT", "__END_AT"


def latest_per_key(changes: DataFrame, key: str | Sequence[str], sequence: Sequence[str] = SEQUENCE) -> DataFrame:
    """SCD type 1: the row with the greatest sequence for every key."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in sequence])
    return changes.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def history(changes: DataFrame, key: str, sequence: Sequence[str] = SEQUENCE) -> DataFrame:
    """SCD type 2 history with ``__START_AT`` / ``__END_AT`` from the first sequence column.

    Uses a single window partitioned by the key: within a key, rows are in
    sequence order; a row is the version of its ``_ingested_at`` when the next
    row has a different one (or there is none), and that next row's
    ``_ingested_at`` is exactly where its interval ends.
    """
    seq0 = sequence[0]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in sequence])
    nxt = F.lead(F.col(seq0)).over(w)
    staged = changes.withColumn("_next", nxt)
    kept = staged.where(F.col("_next").isNull() | (F.col("_next") != F.col(seq0)))
    return kept.withColumn(START, F.col(seq0)).withColumn(END, F.col("_next")).drop("_next")


def with_changes(table: DataFrame, changes: DataFrame, key: str, keeps_history: bool = False) -> DataFrame:
    """A keyed table (history or latest rows) with further versions of some keys; only these keys are resolved anew."""
    keys = changes.select(key).distinct()
    versions = table.join(keys, key, "left_semi").drop(START, END).unionByName(changes)
    fresh = history(versions, key) if keeps_history else latest_per_key(versions, key)
    return table.join(keys, key, "left_anti").unionByName(fresh)


def current_rows(dim: DataFrame) -> DataFrame:
    """The open version of every key of an SCD type 2 history."""
    return dim.where(F.col(END).isNull())


def as_of(dim: DataFrame, instant: datetime | str | Column) -> DataFrame:
    """The version of every key valid at ``instant`` (keys not yet known are absent).

    A text ``instant`` is read as UTC wall-clock time.
    """
    if isinstance(instant, Column):
        ts = instant
    elif isinstance(instant, str):
        ts = utc_timestamp(instant)
    else:
        ts = F.lit(instant).cast("timestamp")
    return dim.where((F.col(START) <= ts) & (F.col(END).isNull() | (F.col(END) > ts)))
