"""Empirical-Bayes shrinkage of failure rates, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Groups are taken to differ at least and at most this much: the share of the
#: variance of single outcomes that lies between groups.
LEAST_SPREAD, MOST_SPREAD = 0.001, 0.5


def prior_weight(failed: str, total: str, mean: str) -> Column:
    """Aggregate over groups: how many outcomes the prior of their rates is worth.

    Each group has ``failed`` of ``total`` outcomes and is expected to fail at the
    rate ``mean``.  The spread of a beta-binomial is fitted by its moments: the
    more the groups' rates differ beyond chance, the less the prior weighs.
    """
    n, rate = F.col(total).cast("double"), F.col(mean)
    chance = F.sum(rate * (1 - rate))
    seen = F.sum(n * F.pow(F.col(failed) / n - rate, 2))
    spread = F.try_divide(seen - chance, F.sum((n - 1) * rate * (1 - rate)))
    bounded = F.greatest(F.lit(LEAST_SPREAD), F.least(F.lit(MOST_SPREAD), F.coalesce(spread, F.lit(LEAST_SPREAD))))
    return 1 / bounded - 1


def shrunk(failed: Column, total: Column, mean: Column, weight: Column) -> Column:
    """Posterior mean of a group's failure rate."""
    return (failed + weight * mean) / (total + weight)


def lower_bound(rate: Column, total: Column, weight: Column, deviations: float) -> Column:
    """The posterior mean less so many posterior standard deviations."""
    return F.greatest(F.lit(0.0), rate - deviations * F.sqrt(rate * (1 - rate) / (total + weight + 1)))
