"""Repair of landed lines that cleaning dropped because a field had been rescued.

Two faults leave no doubt about what was meant: a number sent as text, and a field's name in other letter case.
A line whose rescued keys all have one of these faults is rebuilt and cleaned like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators import scd
from emporium.operators.cleaning import CLEANERS, LINE_POSITION, is_valid
from emporium.sources.entities import Entity
from emporium.sources.json_lines import is_corrupt, typed_value

_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _from_text(value: Column, kind: str) -> Column:
    """The number that a text value holds; NULL for any other value."""
    text = F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    number = F.when(text.rlike(_JSON_NUMBER), F.try_parse_json(text))
    return typed_value(number, F.schema_of_variant(number), kind)[0]


def _in_other_case(field: str) -> Column:
    """Values of the rescued keys that spell ``field`` in other letter case."""
    return F.map_values(F.map_filter("_keys", lambda key, _: (key != field) & (F.lower(key) == field)))


def repaired_lines(bronze: DataFrame, entity: Entity) -> DataFrame:
    """The rescued bronze rows, repaired where that is possible, with their ``outcome``.

    ``repaired`` rows meet all rules of the clean table, ``rejected`` ones break another rule, and
    ``unrepairable`` ones keep their ``_rescued_data``. Rescued values are read as they were stored, where 3.0
    is written as 3 and therefore counts as an integer.
    """
    keys = F.expr("try_variant_get(try_parse_json(_rescued_data), '$', 'map<string, variant>')")
    rows = bronze.where(F.col("_rescued_data").isNotNull()).withColumn("_keys", keys)
    found, hopeless = {}, is_corrupt(F.col("_rescued_data"))
    for field, kind in entity.declared:
        own = F.try_element_at("_keys", F.lit(field))
        number = _from_text(own, kind) if kind in ("double", "int") else F.lit(None)
        others = _in_other_case(field)
        other = F.get(others, 0)
        value, unfit = typed_value(other, F.schema_of_variant(other), kind)
        found[field] = F.coalesce(F.col(field), number, value)
        hopeless = hopeless | (own.isNotNull() & number.isNull()) | (F.size(others) > 1) | F.coalesce(unfit, F.lit(False))
    judged = rows.select("*", hopeless.alias("_hopeless"), *[v.alias(f"_new_{f}") for f, v in found.items()])
    mended = judged.select(
        *[F.when(F.col("_hopeless"), F.col(f)).otherwise(F.col(f"_new_{f}")).alias(f) for f in found],
        F.when(F.col("_hopeless"), F.col("_rescued_data")).alias("_rescued_data"),
        "_ingested_at", "_source_file", LINE_POSITION,
    )
    outcome = F.when(F.col("_rescued_data").isNotNull(), "unrepairable").when(is_valid(entity), "repaired")
    return mended.withColumn("outcome", outcome.otherwise("rejected"))


def clean_repaired(lines: DataFrame, entity: Entity) -> DataFrame:
    """The repaired rows of :func:`repaired_lines` with the columns of the clean table."""
    return CLEANERS[entity.name](lines)


def now_current(repaired: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """File and line of each repaired row that is newer than every other state of its key."""
    latest = scd.latest_per_key(repaired.select(key, *scd.SEQUENCE), key)
    held = current.select(key, F.struct(*scd.SEQUENCE).alias("_held"))
    newer = F.col("_held").isNull() | (F.struct(*scd.SEQUENCE) > F.col("_held"))
    return latest.join(held, key, "left").where(newer).select("_source_file", LINE_POSITION)
