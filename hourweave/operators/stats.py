"""Aggregate statistics written as native aggregate expressions.

Pearson correlation uses the co-moment aggregates (``regr_sxy`` and friends)
over complete pairs and returns NULL, never an error, when either side is
constant or there are fewer than two pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def pearson(y: Column, x: Column) -> Column:
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    r = F.regr_sxy(y, x) / F.sqrt(sxx * syy)
    return F.when((sxx > 0) & (syy > 0), r)


def pearson_over(y: Column, x: Column, w: WindowSpec) -> Column:
    """``pearson`` as a window aggregate, for correlations attached to every row of a small group."""
    sxx = F.regr_sxx(y, x).over(w)
    syy = F.regr_syy(y, x).over(w)
    r = F.regr_sxy(y, x).over(w) / F.sqrt(sxx * syy)
    return F.when((sxx > 0) & (syy > 0), r)


def rmse(a: Column, b: Column) -> Column:
    """Root mean squared difference over rows where both are non-NULL."""
    return F.sqrt(F.avg(F.pow(a - b, 2)))


def mae(a: Column, b: Column) -> Column:
    return F.avg(F.abs(a - b))
