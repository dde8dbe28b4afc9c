"""Reproducible random draws keyed by (seed, purpose, key).

``rand(seed)`` depends on how rows are split into partitions, so a table drawn
with it changes when the cluster layout changes. A draw taken from a hash of the
seed, a purpose label and the row's key depends on nothing else: the same key
keeps its value when other keys are added, on any layout and on any rerun.

The uniform draw is the first 13 hex digits of ``md5('<seed>:<purpose>:<key>')``
read as an unsigned 52-bit integer and divided by 2**52, so it lies in [0, 1).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_uniform(seed: int, purpose: str, key: Column) -> Column:
    """Uniform DOUBLE in [0, 1) determined by seed, purpose and key only."""
    text = F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string"))
    head = F.substring(F.md5(text), 1, 13)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(float(2**52))


def weighted_choice(u: Column, values: Sequence, probs: Sequence[float]) -> Column:
    """Map a uniform draw to one of ``values`` with the given probabilities.

    The probabilities are normalised to their sum; the last value takes the
    remainder so that rounding never leaves a draw unassigned.
    """
    if len(values) != len(probs) or not values:
        raise ValueError("values and probs must be non-empty and of equal length")
    total = float(sum(probs))
    if total <= 0:
        raise ValueError("probabilities must sum to a positive number")
    expr = None
    acc = 0.0
    for value, p in zip(values[:-1], probs[:-1]):
        acc += float(p) / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    last = F.lit(values[-1])
    return last if expr is None else expr.otherwise(last)
