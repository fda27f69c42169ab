"""Reproducible randomness from hashing.

``rand(seed)`` depends on how rows are partitioned. These expressions derive a
uniform number from a seed, a purpose tag and row keys, so a row gets the same
draw wherever it lands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform(seed: int, purpose: str, *keys) -> Column:
    """A uniform double in [0, 1) fixed by ``(seed, purpose, keys)``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def uniform_between(lo: float, hi: float, seed: int, purpose: str, *keys) -> Column:
    return F.lit(float(lo)) + (F.lit(float(hi)) - F.lit(float(lo))) * uniform(seed, purpose, *keys)


def uniform_int(lo: int, hi: int, seed: int, purpose: str, *keys) -> Column:
    """A uniform integer in [lo, hi]."""
    span = int(hi) - int(lo) + 1
    return (F.lit(int(lo)) + F.floor(uniform(seed, purpose, *keys) * F.lit(span))).cast("int")


def exponential(mean: float, seed: int, purpose: str, *keys) -> Column:
    """An exponential draw with the given mean (inverse CDF of a uniform)."""
    u = uniform(seed, purpose, *keys)
    return -F.lit(float(mean)) * F.log1p(-u)


def choice(values, seed: int, purpose: str, *keys) -> Column:
    """A uniform pick from a fixed list of literal values."""
    arr = F.array(*[F.lit(v) for v in values])
    idx = F.floor(uniform(seed, purpose, *keys) * F.lit(len(values))).cast("int")
    return F.element_at(arr, idx + 1)
