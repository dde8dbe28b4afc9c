"""How far the values of each ingest run depart from those of all earlier runs.

A run's values are kept as a quantile sketch of bounded size. Sketches merge, so a run is compared with all that landed
before it without reading earlier values again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEASURES = {"orders": ("total_amount",), "line_items": ("quantity", "unit_price")}
#: Size of a sketch; shares read from it are off by less than half a percent.
SKETCH_SIZE = 1000
#: Quantiles that a distribution is compared by, so that shares are off by one part in this many at most.
STEPS = 200


def run_sketches(bronze: DataFrame, measures: tuple[str, ...]) -> DataFrame:
    """Per measure and run: _ingested_at, measure, run_values, sketch."""
    value = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures]))
    rows = bronze.select("_ingested_at", value.alias("x")).select("_ingested_at", "x.*").where("value is not null")
    return rows.groupBy("_ingested_at", "measure").agg(
        F.count(F.lit(1)).alias("run_values"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def _steps(sketch: str) -> Column:
    ranks = ", ".join(f"{i / STEPS}D" for i in range(1, STEPS + 1))
    return F.expr(f"kll_sketch_get_quantile_double({sketch}, array({ranks}))")


def drift(sketches: DataFrame) -> DataFrame:
    """Per run and measure: _ingested_at, measure, run_values, earlier_values, distance.

    ``distance`` is the greatest difference between the share of the run's values up to any number and the same share
    of all earlier values, to within 0.03; it is NULL for the first run.
    """
    before = Window.partitionBy("measure").orderBy("_ingested_at").rowsBetween(Window.unboundedPreceding, -1)  # one row for each run
    runs = sketches.withColumn("earlier_values", F.coalesce(F.sum("run_values").over(before), F.lit(0)))
    runs = runs.withColumn("earlier", F.kll_merge_agg_double("sketch").over(before))
    known = runs.where("earlier_values > 0")
    sides = [known.select("_ingested_at", "measure", F.explode(_steps(c)).alias("x"), F.lit(sign).alias("sign")) for c, sign in (("sketch", 1), ("earlier", -1))]
    steps = sides[0].unionByName(sides[1]).groupBy("_ingested_at", "measure", "x").agg(F.sum("sign").alias("sign"))
    apart = F.abs(F.sum("sign").over(Window.partitionBy("_ingested_at", "measure").orderBy("x"))) / STEPS
    distances = steps.withColumn("apart", apart).groupBy("_ingested_at", "measure").agg(F.max("apart").alias("distance"))
    return runs.join(distances, ["_ingested_at", "measure"], "left").select("_ingested_at", "measure", "run_values", "earlier_values", "distance")
