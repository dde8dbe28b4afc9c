"""Ingest audits: rescued lines, schema drift, per-file health, repeats, quarantine."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.cleaning import rejection_reason
from emporium.sources.entities import ENTITIES
from emporium.sources.json_lines import is_corrupt, is_new_key, line_keys, object_map_expr


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rescued_lines(bronze_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Every landed line whose bronze row has rescued data, with the sorted rescued keys."""
    parts = []
    for entity, bronze in bronze_by_entity.items():
        keys = F.array_sort(F.map_keys(F.from_json(F.col("_rescued_data"), "map<string,string>")))
        parts.append(
            bronze.where(F.col("_rescued_data").isNotNull()).select(
                F.lit(entity).alias("entity"),
                F.col("_source_file").alias("file_path"),
                F.col("_line_number").alias("line_number"),
                keys.alias("rescued_keys"),
            )
        )
    return _stack(parts)


def schema_evolution(lines_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity and new JSON key: the first file holding it and how many lines carry it.

    "First" is by ``(ingested_at, file_path)``; a struct minimum finds it in the
    same partial aggregation that counts the lines.
    """
    parts = []
    for entity, lines in lines_by_entity.items():
        declared = ENTITIES[entity].field_names
        keyed = line_keys(lines).where(is_new_key(F.col("key"), declared))
        agg = keyed.groupBy("key").agg(
            F.min(F.struct("ingested_at", "file_path")).alias("_first"),
            F.count(F.lit(1)).alias("lines"),
        )
        parts.append(
            agg.select(
                F.lit(entity).alias("entity"),
                F.col("key").alias("column_name"),
                F.col("_first.file_path").alias("first_file"),
                F.col("_first.ingested_at").alias("first_ingested_at"),
                "lines",
            )
        )
    return _stack(parts)


def bronze_file_audit(files: DataFrame, bronze_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Per landing file: lines, rescued and corrupt lines, and pick-up delay in whole seconds."""
    parts = []
    for bronze in bronze_by_entity.values():
        rescued = F.col("_rescued_data")
        parts.append(
            bronze.groupBy(F.col("_source_file").alias("file_path")).agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(rescued.isNotNull()).alias("rescued_lines"),
                F.count_if(rescued.isNotNull() & is_corrupt(rescued)).alias("corrupt_lines"),
            )
        )
    per_file = _stack(parts)
    joined = files.join(per_file, "file_path", "left")
    return joined.select(
        "entity",
        "file_path",
        "file_size_bytes",
        "ingested_at",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("rescued_lines"), F.lit(0)).cast("bigint").alias("rescued_lines"),
        F.coalesce(F.col("corrupt_lines"), F.lit(0)).cast("bigint").alias("corrupt_lines"),
        # Integral division truncates toward zero.
        F.expr("(unix_micros(ingested_at) - unix_micros(file_modified_at)) div 1000000").alias("ingest_delay_seconds"),
    )


def duplicate_deliveries(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Per entity: all lines, distinct line texts, exact repeats, and keys seen on several lines.

    Each figure is a one-row aggregate; they are stacked and folded into one
    row per entity by a grouped sum.
    """
    stacked = None
    for entity, lines in feeds.items():
        key = ENTITIES[entity].key
        x = F.try_element_at(object_map_expr(), F.lit(key))
        key_text = F.when(F.schema_of_variant(x) == F.lit("STRING"), F.variant_get(x, "$", "string"))
        figures = {
            "total_lines": lines.agg(F.count(F.lit(1)).alias("n")),
            "distinct_lines": lines.agg(F.count_distinct(F.sha2("value", 256)).alias("n")),
            "repeated_keys": lines.select(key_text.alias("_key"))
            .where(F.col("_key").isNotNull())
            .groupBy("_key")
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .agg(F.count(F.lit(1)).alias("n")),
        }
        for name, df in figures.items():
            part = df.select(F.lit(entity).alias("entity"), F.lit(name).alias("figure"), "n")
            stacked = part if stacked is None else stacked.unionByName(part)
    folded = stacked.groupBy("entity").agg(
        *[
            F.sum(F.when(F.col("figure") == name, F.col("n"))).cast("bigint").alias(name)
            for name in ("total_lines", "distinct_lines", "repeated_keys")
        ]
    )
    return folded.select(
        "entity",
        "total_lines",
        "distinct_lines",
        (F.col("total_lines") - F.col("distinct_lines")).alias("repeated_lines"),
        "repeated_keys",
    )


def rejected_rows(bronze_by_entity: Mapping[str, DataFrame]) -> DataFrame:
    """Every landed line that silver drops, with the first rule it breaks."""
    parts = []
    for entity, bronze in bronze_by_entity.items():
        reason = rejection_reason(ENTITIES[entity])
        parts.append(
            bronze.select(
                F.lit(entity).alias("entity"),
                F.col("_source_file").alias("file_path"),
                F.col("_line_number").alias("line_number"),
                reason.alias("reason"),
            ).where(F.col("reason").isNotNull())
        )
    return _stack(parts)
