"""Running product line counts over the silver line-item stream.

A Structured Streaming query follows the stored ``silver_line_items`` folder
(file source, ``availableNow``), keeps one count per product in its state
store, and after each micro-batch writes the complete counts as snapshot
``v=<batch id>`` and commits it. Every silver row is read once, in one pass,
however many refreshes feed the folder; rows of batch folders that no refresh
has committed are skipped, so a crashed refresh that is redone is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.streaming.refresh import SILVER, StoredWarehouse
from emporium.streaming.storage import ProgressLog

SILVER_LINE_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("line_item_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
        T.StructField("line_total", T.DecimalType(22, 2)),
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("_line_number", T.IntegerType()),
        T.StructField("_run", T.LongType()),
        T.StructField("_batch", T.LongType()),
    ]
)


class ProductFrequencies:
    """Product line counts of a stored warehouse, maintained by a streaming aggregation."""

    def __init__(self, spark: SparkSession, store: StoredWarehouse):
        self.spark = spark
        self.store = store
        self.path = store.layout.table("product_line_counts")
        self.checkpoint = store.layout.checkpoint("product_line_counts")
        self.log = ProgressLog(spark, f"{self.path}/_progress")

    def update(self) -> None:
        """Fold every silver row not yet counted into the running counts, then stop."""
        committed = sorted({p["batch"] for _, p in self.store.committed()})
        rows = (
            self.spark.readStream.schema(SILVER_LINE_ITEM_SCHEMA)
            .parquet(self.store.table_path(SILVER["line_items"]))
            .where(F.col("_batch").isin(committed))
        )
        counts = rows.groupBy("product_name").agg(F.count(F.lit(1)).alias("lines"))

        def publish(snapshot: DataFrame, batch_id: int) -> None:
            snapshot.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
            self.log.commit(batch_id, {"version": batch_id})

        query = (
            counts.writeStream.outputMode("complete")
            .foreachBatch(publish)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def counts(self) -> DataFrame | None:
        last = self.log.last()
        if last is None:
            return None
        return self.spark.read.parquet(f"{self.path}/v={last[0]}")

    def frequent(self, support: float = 0.01) -> DataFrame:
        """Products holding at least ``support`` of all counted lines."""
        counts = self.counts()
        if counts is None:
            return self.spark.createDataFrame([], "product_name string, approx_lines bigint")
        total = F.sum("lines").over(Window.partitionBy())
        return (
            counts.select("product_name", F.col("lines").alias("approx_lines"), total.alias("_total"))
            .where(F.col("approx_lines") >= F.col("_total") * F.lit(support))
            .select("product_name", "approx_lines")
        )
