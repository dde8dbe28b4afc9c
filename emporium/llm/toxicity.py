"""A toxicity classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.grams import hashed, letter_rows
from emporium.llm.storage import stored

BITS = 18
SIZES = (3, 4, 5)
ROWS = 64


@dataclass(frozen=True)
class ToxicityModel:
    """Place of each hashed n-gram among the features (-1: none), their weights, and the intercept."""

    places: np.ndarray
    weights: np.ndarray
    intercept: float


def present(text: pa.Array, places: np.ndarray, n_features: int) -> Iterator[np.ndarray]:
    """Which features occur in each text, as groups of boolean rows."""
    for _, n, letters, owner in letter_rows(text, ROWS):
        flags = np.zeros((n, n_features), bool)
        for size in SIZES:
            grams, whose = hashed(letters, owner, size, BITS)
            place = places[grams]
            flags[whose[place >= 0], place[place >= 0]] = True
        yield flags


def fit(docs: DataFrame, labels: DataFrame, *, id: str = "doc_id", text: str = "text", toxic: str = "toxic", per_class: int = 5000, n_features: int = 2048) -> ToxicityModel:
    """Learn from at most ``per_class`` toxic and as many other documents, drawn by a hash of ``id``.

    An n-gram's ratio is the logarithm of the share of toxic documents that hold it over that of the
    others. The n-grams that tell most apart become features; a logistic regression on presence
    times ratio gives their weights. The intercept is moved to the classes' true shares. Labels
    other than 0 and 1, and rows without identifier, teach nothing; of several labels for one
    document, the highest counts. Without both classes, every score is the share of toxic labels.
    """
    marks = labels.select(F.col(id).alias("id"), F.col(toxic).alias("toxic")).where("id is not null and toxic in (0, 1)")
    marks = marks.groupBy("id").agg(F.max("toxic").alias("toxic"))
    shares = {row["toxic"]: row["count"] for row in marks.groupBy("toxic").count().collect()}
    n_toxic, n_clean = shares.get(1, 0), shares.get(0, 0)
    prior = float(np.log((n_toxic + 0.5) / (n_clean + 0.5)))
    nothing = ToxicityModel(np.full(1 << BITS, -1, np.int32), np.zeros(0, np.float32), prior)
    if not n_toxic or not n_clean:
        return nothing
    drawn = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id"))
    # WindowGroupLimit does not apply to this many rows; a threshold on the hash keeps the sort small.
    rate = F.when(F.col("toxic") == 1, 2.0 * per_class / n_toxic).otherwise(2.0 * per_class / n_clean)
    near = marks.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < rate * (1 << 30))
    chosen = near.withColumn("n", drawn).where(F.col("n") <= per_class).select("id", "toxic")
    texts = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id").select("toxic", "text"))  # at most 2 * per_class rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, every = np.zeros((2, 1 << BITS), np.int64), np.arange(1 << BITS, dtype=np.int32)
        for batch in batches:
            marked, start = batch.column("toxic").to_numpy().astype(bool), 0
            for flags in present(batch.column("text"), every, 1 << BITS):
                which = marked[start : start + len(flags)]
                seen += flags[~which].sum(0), flags[which].sum(0)
                start += len(flags)
        grams = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(seen[1, grams]), pa.array(seen[0, grams])], ["gram", "toxic", "clean"])

    counts = sample.mapInArrow(count, "gram long, toxic long, clean long").groupBy("gram")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toPandas()  # at most 2 ** BITS rows
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return nothing
    p, q = (counts["toxic"].to_numpy() + 1) / (sizes[1] + 2), (counts["clean"].to_numpy() + 1) / (sizes[0] + 2)
    ratio = np.log(p / q)
    best = np.lexsort((counts["gram"].to_numpy(), -(p - q) * ratio))[:n_features]
    places = np.full(1 << BITS, -1, np.int32)
    places[counts["gram"].to_numpy()[best]] = np.arange(len(best))

    def marked_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.packbits(row).tobytes() for flags in present(batch.column("text"), places, len(best)) for row in flags]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(rows, pa.binary())], ["toxic", "bits"])

    rows = sorted(sample.mapInArrow(marked_rows, "toxic int, bits binary").collect())
    x = np.unpackbits(np.stack([np.frombuffer(row["bits"], np.uint8) for row in rows]), axis=1, count=len(best))
    y = np.array([row["toxic"] for row in rows], np.float32)
    scale = ratio[best].astype(np.float32)
    weights, intercept = logistic(x * scale, y)
    return ToxicityModel(places, weights * scale, intercept + prior - float(np.log(sizes[1] / sizes[0])))


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression with a squared penalty, by accelerated gradient."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    v = np.ones(x.shape[1], np.float32)
    for _ in range(10):  # the largest curvature sets the step
        v = x.T @ (x @ v)
        norm = np.linalg.norm(v)
        v /= norm
    rate = 1 / (0.25 * norm / len(x) + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y
        shrink = ahead * penalty
        shrink[-1] = 0
        new = ahead - rate * (x.T @ error / len(x) + shrink)
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """Score of each text from 0 to 1, higher for likelier toxic; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m = shared.value
        sums = [flags @ m.weights for flags in present(texts, m.places, len(m.weights))]
        total = np.concatenate([np.empty(0), *sums]) + m.intercept
        return pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    return score(F.col(text))
