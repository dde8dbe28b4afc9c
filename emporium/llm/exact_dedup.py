"""Groups of documents with identical text, found by merging digest runs in a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN_IN = 16
ROUNDS = 2


def identical_texts(docs: DataFrame, *, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """Give every document the identifier that stays for its text.

    Documents are dealt into ``FAN_IN ** ROUNDS`` runs by their identifier. A run holds one entry
    for each distinct text: digest, identifier to keep and number of copies. In each round sixteen
    neighbouring runs become one, and entries of equal texts one entry, so that after the last
    round a text has a single entry, however many copies it has. An entry merges only with one
    whose SHA-256 digest, byte length and 64-bit hash are all the same: this is verified at every
    level. The decision then goes back to the runs that held the text, which spreads the copies of a
    frequent text over as many keys as there are runs.

    Returns one row per document: ``id``, keep_id, group_size, kept, text_sha256. ``keep`` is
    "smallest" or "largest". A null text counts as empty. Documents without an identifier are
    counted, and are kept only where no copy has one. Rows that repeat both text and identifier
    are one document: they share the same decision. Other columns are not read.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    body = F.coalesce(F.col(text), F.lit(""))
    same = ["digest", "n_bytes", "hash"]
    rows = docs.select(
        F.col(id).alias("id"),
        F.sha2(body, 256).alias("digest"),
        F.octet_length(body).alias("n_bytes"),
        F.xxhash64(body).alias("hash"),
        F.pmod(F.xxhash64(F.col(id)), F.lit(FAN_IN**ROUNDS)).cast("int").alias("run"),
    )
    entries = rows.groupBy("run", *same).agg(best("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    entries = entries.withColumn("held_by", F.array("run"))
    for _ in range(ROUNDS):
        entries = _merged(entries.withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int")), same, best)
    copied = entries.where("copies > 1").select(*same, "keep_id", "copies", F.explode("held_by").alias("run"))
    found = rows.join(copied, ["run", *same], "left")
    keep_id = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id),
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _merged(entries: DataFrame, same: list[str], best: type[F.min] | Column) -> DataFrame:
    """One entry for each text in a run; ``held_by`` lists the first runs, at most all of them."""
    return entries.groupBy("run", *same).agg(
        best("keep_id").alias("keep_id"),
        F.sum("copies").alias("copies"),
        F.flatten(F.collect_list("held_by")).alias("held_by"),
    )
