"""Feature transforms and vector arithmetic as native column expressions.

Dot products of a known width are unrolled into a sum of products, which stays
inside generated code; ``aggregate`` lambdas would not.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def min_max_scale(x: Column | str, lo: Column | str, hi: Column | str) -> Column:
    """``(x - lo) / (hi - lo)``, or 0.5 for a constant feature (``hi = lo``)."""
    x, lo, hi = _col(x), _col(lo), _col(hi)
    return F.when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))


def one_hot(value: Column | str, width: int, weight: float = 0.5) -> list[Column]:
    """``width`` slots, slot ``i`` holding ``weight`` where ``value = i``.

    Values at or beyond ``width`` (the dropped last category), negative values
    and nulls encode as all zeros.
    """
    value = _col(value)
    return [F.when(value == i, F.lit(weight)).otherwise(F.lit(0.0)) for i in range(width)]


def bucket_subjectivity(
    score: Column | str, low: float = 1 / 3, high: float = 1 / 3, weight: float = 0.3
) -> list[Column]:
    """Low / medium / high slots: ``weight`` in the one the score falls in."""
    s = _col(score)
    return [
        F.when(s < F.lit(low), F.lit(weight)).otherwise(F.lit(0.0)),
        F.when((s >= F.lit(low)) & (s <= F.lit(high)), F.lit(weight)).otherwise(F.lit(0.0)),
        F.when(s > F.lit(high), F.lit(weight)).otherwise(F.lit(0.0)),
    ]


def bucket_polarity(score: Column | str, weight: float = 0.5) -> list[Column]:
    """Negative / neutral / positive slots: ``weight`` in the one that applies."""
    s = _col(score)
    return [
        F.when(s < F.lit(0.0), F.lit(weight)).otherwise(F.lit(0.0)),
        F.when(s == F.lit(0.0), F.lit(weight)).otherwise(F.lit(0.0)),
        F.when(s > F.lit(0.0), F.lit(weight)).otherwise(F.lit(0.0)),
    ]


def dot(a: Column | str, b: Column | str, width: int) -> Column:
    """Unrolled dot product of two arrays of known ``width``."""
    a, b = _col(a), _col(b)
    return reduce(lambda acc, i: acc + a[i] * b[i], range(1, width), a[0] * b[0])


def norm(a: Column | str, width: int) -> Column:
    """Euclidean norm of an array of known ``width``."""
    return F.sqrt(dot(a, a, width))


def cosine_similarity(a: Column | str, b: Column | str, width: int) -> Column:
    """``dot(a, b) / (|a| |b|)``, or 0 when either norm is 0."""
    denom = norm(a, width) * norm(b, width)
    return F.when(denom == 0, F.lit(0.0)).otherwise(dot(a, b, width) / denom)
