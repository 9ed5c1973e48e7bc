"""Deterministic pseudorandom values derived from a row's key and a seed.

``rand()`` depends on partitioning and row order, so a retried task may produce different values
from its first attempt. Hashing the key is reproducible across clusters and retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions import ColumnOrName
from gaugeworks.functions.numbers import double_array

Seed = int | str

_RESOLUTION = 2.0**-52


def random_bits(*keys: ColumnOrName, seed: Seed) -> Column:
    """Return 64 pseudorandom bits per distinct key. Different seeds give independent values."""
    return F.xxhash64(F.lit(str(seed)), *keys)


def uniform(*keys: ColumnOrName, seed: Seed) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (F.shiftrightunsigned(random_bits(*keys, seed=seed), 12) + 0.5) * _RESOLUTION


def normal(*keys: ColumnOrName, seed: Seed) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(*keys, seed=f"{seed}/radius")))
    return radius * F.cos(math.tau * uniform(*keys, seed=f"{seed}/angle"))


def poisson(*keys: ColumnOrName, mean: float, seed: Seed) -> Column:
    """Sample from a Poisson distribution using inverse transform sampling."""
    if mean < 0:
        raise ValueError(f"the mean must not be negative, but is {mean}")
    if mean == 0:
        return F.lit(0)
    cdf, pmf = [math.exp(-mean)], 1.0
    while len(cdf) <= mean or pmf > _RESOLUTION:
        pmf = math.exp(len(cdf) * math.log(mean) - mean - math.lgamma(len(cdf) + 1))
        cdf.append(cdf[-1] + pmf)
    u = uniform(*keys, seed=seed)
    return F.when(u <= cdf[0], 0).otherwise(
        F.size(F.filter(double_array(cdf), lambda p: p < u))
    )
