"""Scoring text under a unigram language model of vocabulary pieces, over all segmentations."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.arrow_text import LOWER_SPACED, slices, sums, words
from emporium.llm.shipping import made_once
from emporium.llm.storage import stored

HEAD = 1_000_000
TOGETHER = 20_000
FILTER_BITS = 20


@dataclass(frozen=True)
class Pieces:
    """Pieces as byte strings, in order of their hashes, with natural log-probabilities.

    A space stands for the sign that begins a word. ``end`` is the log-probability that a text ends.
    """

    hashes: np.ndarray
    scores: np.ndarray
    longest: int
    end: float

    @property
    def likely(self) -> np.ndarray:
        """Marks hash prefixes that some piece has, to pass over most strings that are none."""
        marks = np.zeros(1 << FILTER_BITS, bool)
        marks[self.hashes >> np.uint64(64 - FILTER_BITS)] = True
        return marks


FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _hash(data: bytes) -> int:
    h = 0
    for byte in data:
        h = (h * int(FACTOR) + byte + 1) % (1 << 64)
    return h


def vocabulary(model: str) -> Pieces:
    """Pieces of a sentence-piece file with scores as log-probabilities.

    Scores that sum to one as probabilities are taken as they are. Those of a merge list are only
    ranks; a piece of rank r then starts with a probability in proportion to 1 / (r + 3).
    """
    source = sentencepiece.SentencePieceProcessor(model_file=model)
    scores: dict[bytes, float] = {}
    for i in range(source.vocab_size()):
        piece = source.id_to_piece(i)
        if source.is_byte(i):
            scores.setdefault(bytes([int(piece[3:5], 16)]), -1e9)
        elif not (source.is_unknown(i) or source.is_control(i) or source.is_unused(i)):
            text = piece.replace("▁", " ").encode()
            scores[text] = max(scores.get(text, -1e9), source.get_score(i))
    values = np.array(list(scores.values()))
    if not 0.5 < np.exp(values).sum() < 2:
        values = -np.log(3 - np.clip(values, -2.0 * len(values), 0))
    return _pieces([_hash(p) for p in scores], values, max(map(len, scores)), 0.01)


def _pieces(hashes: list[int] | np.ndarray, values: np.ndarray, longest: int, end: float) -> Pieces:
    """Scores scaled so that the pieces and the end of a text together have probability one."""
    hashes = np.array(hashes, np.uint64)
    order = np.argsort(hashes)
    total = np.log(np.exp(values).sum()) - np.log1p(-end)
    return Pieces(hashes[order], values[order] - total, longest, float(np.log(end)))


def _hits(rows: np.ndarray, pieces: Pieces, likely: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces in words of one length, by end and start: the words that have one there, and which."""
    n = rows.shape[1]
    prefix = np.zeros((n + 1, len(rows)), np.uint64)
    for i in range(n):
        prefix[i + 1] = prefix[i] * FACTOR + rows[:, i] + np.uint64(1)
    powers = [np.uint64(pow(int(FACTOR), k, 1 << 64)) for k in range(pieces.longest + 1)]
    for end in range(1, n + 1):
        for start in range(max(0, end - pieces.longest), end):
            h = prefix[end] - prefix[start] * powers[end - start]
            which = np.flatnonzero(likely[h >> np.uint64(64 - FILTER_BITS)])
            place = np.minimum(np.searchsorted(pieces.hashes, h[which]), len(pieces.hashes) - 1)
            true = pieces.hashes[place] == h[which]
            if true.any():
                yield end, start, which[true], place[true]


def marginals(texts: list[bytes], pieces: Pieces, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each word, summed over all of its segmentations, by a forward recursion.

    With ``weights`` (how often each word occurs), also the expected number of each piece, which
    takes a backward recursion. Words of one length are worked on together.
    """
    total, expected = np.zeros(len(texts)), None if weights is None else np.zeros(len(pieces.hashes))
    lengths, likely = np.fromiter(map(len, texts), np.int64, len(texts)), pieces.likely
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for same in np.split(order, cuts):
        n = int(lengths[same[0]]) if len(same) else 0
        for at in range(0, len(same) if n else 0, TOGETHER):
            group = same[at : at + TOGETHER]
            rows = np.frombuffer(b"".join([texts[i] for i in group]), np.uint8).reshape(len(group), n)
            forward = np.full((n + 1, len(group)), -np.inf)
            forward[0] = 0
            kept = []
            for end, start, which, place in _hits(rows, pieces, likely):
                forward[end, which] = np.logaddexp(forward[end, which], forward[start, which] + pieces.scores[place])
                if weights is not None:
                    kept.append((end, start, which, place))
            total[group] = forward[n]
            if weights is not None:
                backward = np.full((n + 1, len(group)), -np.inf)
                backward[n] = 0
                for end, start, which, place in reversed(kept):
                    after = backward[end, which] + pieces.scores[place]
                    backward[start, which] = np.logaddexp(backward[start, which], after)
                    share = np.exp(forward[start, which] + after - forward[n, which]) * weights[group][which]
                    expected += np.bincount(place, share, len(expected))
    return total, expected


def gathered(batches: Iterator[pa.RecordBatch], rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Batches joined until they have ``rows`` rows: words are short, and many are worked on at once."""
    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def word_counts(docs: DataFrame, text: str, learns: Column) -> DataFrame:
    """Each distinct word of all documents: word, n (how often it occurs), c (how often where ``learns``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taught = batch.column("learns").to_numpy(zero_copy_only=False).astype(bool)
            for first, part in slices(batch.column("text")):
                coded, ends = words(part, LOWER_SPACED)
                codes, size = coded.indices.to_numpy(), len(coded.dictionary)
                learned = np.repeat(taught[first : first + len(part)], np.diff(np.concatenate([[0], ends])))
                n, c = (np.bincount(x, minlength=size).astype(np.int64) for x in (codes, codes[learned]))
                yield pa.RecordBatch.from_arrays([coded.dictionary.cast(pa.string()), pa.array(n), pa.array(c)], ["word", "n", "c"])

    rows = docs.select(F.col(text).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    return rows.mapInArrow(count, "word string, n long, c long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def fit(counts: DataFrame, n_texts: int, start: Pieces, rounds: int = 2) -> Pieces:
    """Re-estimate the pieces' probabilities from word counts (word, c), by expectation maximisation.

    Each round sums the expected number of every piece over all segmentations of all words, on the
    executors; the driver receives one number for each piece.
    """
    pieces = start
    for _ in range(rounds):
        shared = counts.sparkSession.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            found = np.zeros(len(shared.value.hashes))
            for batch in gathered(batches):
                texts = [b" " + w for w in batch.column("word").cast(pa.binary()).to_pylist()]
                found += marginals(texts, shared.value, batch.column("c").to_numpy())[1]
            some = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found[some])], ["piece", "expected"])

        sums_ = counts.where("c > 0").select("word", "c").mapInArrow(expect, "piece long, expected double")
        rows = sums_.groupBy("piece").agg(F.sum("expected").alias("expected")).toPandas()
        expected = np.full(len(pieces.hashes), 0.1)
        expected[rows["piece"].to_numpy()] += rows["expected"].to_numpy()
        pieces = _pieces(pieces.hashes, np.log(expected), pieces.longest, (n_texts + 0.5) / (n_texts + 1 + expected.sum()))
    return pieces


def _by_word(table: pa.Table) -> tuple[dict[str, int], np.ndarray]:
    """Each word's column in an array of c, base and score, whose last column is zero for other words."""
    values = np.stack([np.append(table.column(c).to_numpy(), 0.0) for c in ("c", "base", "score")])
    return {w: i for i, w in enumerate(table.column("word").to_pylist())}, values


def scored(docs: DataFrame, learns: Column, model: str, *, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text under a subword model and a word model, both learned where ``learns`` is true.

    The subword model draws pieces of the vocabulary ``model`` until it draws the end of the text; a
    text's probability is the sum over all of its segmentations. Pieces never reach over white space, so
    it is the product of the words' probabilities, and each distinct word is worked on once. ASCII
    capitals count as small letters, and words are separated by ASCII white space.

    The word model gives a token (a word, or the end of the text) the probability
    ``(c + 0.5) / (N + 0.5 * (V + 1))``, with c the token's count, N all and V the distinct learned tokens.

    Words that make up more than a millionth of all are at most a million; their scores go to every
    executor. The scores of all others are joined by word.

    Returns ``id``, n_tokens, n_known (tokens with c > 0), train_tokens (N), base_score and score; both
    scores are log10 probabilities. Null texts count as empty. Other columns are not read.
    """
    learns = F.coalesce(learns, F.lit(False))
    counts = stored(word_counts(docs, text, learns))
    n_texts = docs.where(learns).count()
    size = counts.agg(F.sum("n").alias("n"), F.sum("c").alias("c"), F.count_if(F.col("c") > 0).alias("v")).first()
    n_all, n_learned, distinct = (size["n"] or 0), (size["c"] or 0) + n_texts, size["v"] + (n_texts > 0)
    pieces = fit(counts, n_texts, vocabulary(model))
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            texts = [b" " + w for w in batch.column("word").cast(pa.binary()).to_pylist()]
            score = marginals(texts, shared.value)[0] / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], ["word", "n", "c", "score"])

    unit = n_learned + 0.5 * (distinct + 1)
    base = lambda c: F.log10((c + 0.5) / F.lit(unit))
    table = stored(counts.mapInArrow(weigh, "word string, n long, c long, score double").withColumn("base", base(F.col("c"))))
    head = table.where(F.col("n") > n_all / HEAD).select("word", "c", "base", "score").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(head)
    key = uuid.uuid4().hex

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values = made_once(key, lambda: _by_word(known.value))
        for batch in batches:
            for first, part in slices(batch.column("text")):
                coded, ends = words(part, LOWER_SPACED)
                codes = coded.indices.to_numpy()
                place = np.array([at.get(w, -1) for w in coded.dictionary.to_pylist()], np.int64)
                place = place[codes] if len(codes) else place
                rare = np.flatnonzero(place < 0)
                after = np.searchsorted(rare, ends)
                offsets = pa.array(np.concatenate([[0], after]).astype(np.int32))
                lists = pa.ListArray.from_arrays(offsets, coded.dictionary.cast(pa.string()).take(pa.array(codes[rare])))
                c, base_, score = values[:, place]
                totals = sums(np.ones(len(place), np.int64), ends), sums((c > 0).astype(np.int64), ends), sums(base_, ends), sums(score, ends)
                columns = [batch.column("id").slice(first, len(part)), *map(pa.array, totals), lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "words", "known", "base", "score", "rare"])

    kind = dict(docs.select(F.col(id).alias("id")).dtypes)["id"]
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    rows = rows.mapInArrow(look_up, f"id {kind}, words long, known long, base double, score double, rare array<string>")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))
    rare = rows.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("k"))
    rest = rare.join(table.where(F.col("n") <= n_all / HEAD), "word").groupBy("row")
    rest = rest.agg(*[F.sum(F.col("k") * x).alias(f"rare_{name}") for name, x in (("known", F.when(F.col("c") > 0, 1).otherwise(0)), ("base", F.col("base")), ("score", F.col("score")))])
    whole = lambda name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
    return rows.join(rest, "row", "left").select(
        F.col("id").alias(id),
        (F.col("words") + 1).alias("n_tokens"),
        (whole("known") + F.lit(int(n_texts > 0))).alias("n_known"),
        F.lit(n_learned).cast("long").alias("train_tokens"),
        (whole("base") + base(F.lit(n_texts))).alias("base_score"),
        (whole("score") + F.lit(pieces.end / np.log(10))).alias("score"),
    )
