"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.grams import hashed, letter_rows
from emporium.llm.storage import stored

BITS = 14
SIZES = (2, 3)
ROWS = 32
SHARES = 32
MAX_LANGUAGES = 1000
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids with their languages, the weight of each n-gram, and the least cosine of each language."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray


def counted(text: pa.Array):
    """Groups of texts: position of the first, n-gram counts (one row for each text), and which have letters."""
    for first, n, letters, owner in letter_rows(text, ROWS):
        counts = np.zeros(n << BITS, np.float32)
        for size in SIZES:
            grams, whose = hashed(letters, owner, size, BITS)
            counts += np.bincount((whose << BITS) + grams, minlength=n << BITS)
        yield first, counts.reshape(n, -1), np.bincount(owner[letters != 32], minlength=n) > 0


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def fit(docs: DataFrame, *, id: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = 500, centroids: int = 3) -> LanguageModel:
    """Learn centroids from at most ``per_language`` documents of each language, drawn by a hash of ``id``.

    Rows without identifier, language or a letter in their text teach nothing. Each language's n-gram vectors are
    clustered by cosine into ``centroids`` groups on the executors; the driver receives the centroids.
    At most 1,000 languages are accepted. Documents are read twice: to draw, and to fetch the texts drawn.
    """
    docs = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    docs = docs.where(F.col("text").rlike(r"\p{L}"))
    # Ranked within shares of a language first, so that no task ranks all its documents.
    chosen = docs.select("id", "lang", F.pmod(F.xxhash64(F.lit("share"), "id"), F.lit(SHARES)).alias("share"))
    for group in (["lang", "share"], ["lang"]):
        drawn = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("id"), "id"))
        chosen = chosen.withColumn("n", drawn).where(F.col("n") <= per_language)
    chosen = stored(chosen.select("id", "lang").distinct())
    if chosen.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")
    sample = stored(docs.join(F.broadcast(chosen), ["id", "lang"]).select("lang", "text"))  # per_language rows of 1,000 languages at most

    @F.arrow_udf("binary")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for _, rows, _ in counted(texts) for row in rows], pa.binary())

    vectors = sample.select("lang", vector("text").alias("vector"))

    def present(frame: pd.DataFrame) -> pd.DataFrame:
        rows = np.stack([np.frombuffer(v, np.float32) for v in frame["vector"]])
        return pd.DataFrame({"n": [len(rows)], "having": [(rows > 0).sum(0).astype(np.int64).tobytes()]})

    found = vectors.groupBy("lang").applyInPandas(present, "n long, having binary").collect()
    total = sum(row["n"] for row in found)
    having = sum((np.frombuffer(row["having"], np.int64) for row in found), np.zeros(1 << BITS, np.int64))
    weights = (np.log((total + 1) / (having + 1)) + 1).astype(np.float32)

    def clustered(frame: pd.DataFrame) -> pd.DataFrame:
        rows = unit(np.stack([np.frombuffer(v, np.float32) for v in sorted(frame["vector"])]) * weights)
        centres = rows[:1]
        for _ in range(min(centroids, len(rows)) - 1):  # start far apart
            centres = np.vstack([centres, rows[(rows @ centres.T).max(1).argmin()]])
        for _ in range(10):
            nearest = (rows @ centres.T).argmax(1)
            centres = unit(np.stack([rows[nearest == k].sum(0) if (nearest == k).any() else c for k, c in enumerate(centres)]))
        least = float((rows @ centres.T).max(1).min())
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "least": least, "centre": [c.astype(np.float32).tobytes() for c in centres]})

    learned = sorted(vectors.groupBy("lang").applyInPandas(clustered, "lang string, least double, centre binary").collect())
    centres = [np.frombuffer(row["centre"], np.float32) for row in learned]
    return LanguageModel(
        [row["lang"] for row in learned],
        np.stack(centres) if centres else np.empty((0, 1 << BITS), np.float32),
        weights,
        np.array([row["least"] for row in learned]),
    )


def identified(docs: DataFrame, model: LanguageModel, text: str = "text", *, slack: float = 0.25) -> Column:
    """A struct for each text: lang, score (cosine with the nearest centroid, 0 to 1) and rejected.

    A text is rejected if it has no letter (lang is then "und"), or if its cosine is below ``slack``
    times the least that any learned document of that language had: it is too far from all languages
    known. ``lang`` still names the nearest one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        m = shared.value
        names, scores, rejected = [], [], []
        for _, rows, lettered in counted(texts):
            if not m.languages:
                lettered = np.zeros(len(rows), bool)
                best, score = np.zeros(len(rows), int), np.zeros(len(rows))
            else:
                cosines = unit(rows * m.weights) @ m.centroids.T
                best = cosines.argmax(1)
                score = np.where(lettered, np.clip(cosines.max(1), 0, 1), 0).astype(float)
            names.extend(m.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), lettered.tolist(), strict=True))
            scores.append(score)
            rejected.append(~lettered | (score < slack * m.least[best] if m.languages else True))
        columns = pa.array(names, pa.string()), *(pa.array(np.concatenate([np.empty(0, t), *x]), k) for x, t, k in ((scores, float, pa.float64()), (rejected, bool, pa.bool_())))
        return pa.StructArray.from_arrays(columns, ["lang", "score", "rejected"])

    return identify(F.col(text))
