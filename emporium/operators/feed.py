"""What changed in the keyed gold tables between two states, so that a copy can follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators import scd

#: Columns that tell where a row came from, not what it says.
ORIGIN = ("_ingested_at", "_source_file")


def row_changes(old: DataFrame, new: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of ``new`` that are inserted or updated against ``old``: change, changed_columns, and the new row.

    Both hold one row for each key. ``new`` may be held to rows that can differ.
    """
    values = [c for c in columns if c != key and c not in ORIGIN]
    before = old.select(F.col(key), F.struct(*values).alias("_old"))
    joined = new.select(*columns).join(before, key, "left")
    named = [F.when(~F.col(c).eqNullSafe(F.col(f"_old.{c}")), F.lit(c)) for c in sorted(values)]
    is_new = F.col("_old").isNull()
    rows = joined.select(
        F.when(is_new, "inserted").otherwise("updated").alias("change"),
        F.when(~is_new, F.array_compact(F.array(*named))).alias("changed_columns"),
        *columns,
    )
    return rows.where((F.col("change") == "inserted") | (F.size("changed_columns") > 0))


def current_changes(versions: DataFrame, current: DataFrame, key: str, columns: list[str], since: Column) -> DataFrame:
    """:func:`row_changes` of a current-state table since ``since``, from its stream of versions.

    Only keys whose current row landed since then can have changed, and only their earlier versions are resolved.
    """
    new = current.where(F.col("_ingested_at") >= since)
    before = versions.where(F.col("_ingested_at") < since).join(new.select(key), key, "left_semi")
    return row_changes(scd.latest_per_key(before, key), new, key, columns)


def version_changes(history: DataFrame, columns: list[str], since: Column) -> DataFrame:
    """Versions of a history that were inserted since ``since``, and earlier ones that were closed since then."""
    change = F.when(F.col(scd.START) >= since, "inserted").when(F.col(scd.END) >= since, "closed")
    rows = history.select(change.alias("change"), F.lit(None).cast("array<string>").alias("changed_columns"), *columns)
    return rows.where("change is not null")


def applied(old: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """A copy in its old state, brought to the new one with the stored changes."""
    rows = changes.select(*old.columns)
    return old.join(rows.select(*keys), keys, "left_anti").unionByName(rows)
