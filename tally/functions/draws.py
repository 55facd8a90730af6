"""Seeded pseudo-random draws that do not depend on partitioning.

Each value is a hash of the seed and the draw's identifying keys, so a
re-executed task (after a lost executor) or a different partitioning yields
exactly the same draws; ``rand()`` would not.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def _hash(seed: int, *keys: Column) -> Column:
    return F.xxhash64(F.lit(int(seed)), *keys)


def uniform_index(seed: int, size: Column, *keys: Column) -> Column:
    """An index in [0, size) drawn uniformly from the seed and keys (64-bit hash, negligible bias)."""
    return F.pmod(_hash(seed, *keys), size.cast("long"))


def unit_uniform(seed: int, *keys: Column) -> Column:
    """A double in [0, 1) from the top 53 bits of the hash of the seed and keys."""
    bits = F.shiftrightunsigned(_hash(seed, *keys), 11).bitwiseAND(F.lit(_MANTISSA))
    return bits.cast("double") / float(1 << 53)


def _poisson_cdf(rate: float, upto: int) -> list[float]:
    cdf, term, total = [], math.exp(-rate), 0.0
    for k in range(upto + 1):
        total += term
        cdf.append(total)
        term *= rate / (k + 1)
    return cdf


def poisson_weight(u: Column, rate: float = 1.0, max_k: int = 20) -> Column:
    """Inverse-CDF Poisson(rate) draw from a uniform ``u``: the smallest k with CDF(k) > u.

    Thresholds come from the Poisson formula; beyond ``max_k`` the remaining
    probability is below 1e-19 for rate 1.
    """
    expr = F.lit(max_k)
    for k, threshold in reversed(list(enumerate(_poisson_cdf(rate, max_k - 1)))):
        expr = F.when(u < F.lit(threshold), F.lit(k)).otherwise(expr)
    return expr.cast("int")
