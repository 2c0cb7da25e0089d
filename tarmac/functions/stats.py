"""Pearson correlation from exact integer moments.

Spark's ``corr`` raises DIVIDE_BY_ZERO under ANSI mode when one input is constant, and its
floating-point merge order depends on partitioning. For integer inputs we instead aggregate the
exact moments n, Sx, Sy, Sxx, Syy, Sxy as 64-bit sums (partial aggregation keeps them cheap and
skew-proof), combine them exactly in 38-digit decimals, and divide once in double precision. The
result is the correctly rounded correlation, identical however the rows are split into
partitions or stream batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENT_NAMES = ("n", "sx", "sy", "sxx", "syy", "sxy")


def moment_aggs(x: Column, y: Column, prefix: str) -> list[Column]:
    """Aggregate expressions for the moments of (x, y) over rows where both are non-NULL."""
    both = x.isNotNull() & y.isNotNull()
    xl = F.when(both, x.cast("bigint"))
    yl = F.when(both, y.cast("bigint"))
    exprs = [F.count(xl), F.sum(xl), F.sum(yl), F.sum(xl * xl), F.sum(yl * yl), F.sum(xl * yl)]
    return [e.alias(f"{prefix}{name}") for e, name in zip(exprs, MOMENT_NAMES)]


def merge_moment_aggs(prefix: str) -> list[Column]:
    """Aggregates that combine already aggregated moment columns (sums of sums)."""
    return [F.sum(f"{prefix}{name}").alias(f"{prefix}{name}") for name in MOMENT_NAMES]


def pearson_from_moments(prefix: str) -> Column:
    """Correlation from moment columns; NULL when fewer than two pairs or a side is constant."""
    n, sx, sy, sxx, syy, sxy = (F.col(f"{prefix}{name}").cast("decimal(38,0)")
                                for name in MOMENT_NAMES)
    cov = n * sxy - sx * sy
    var_x = n * sxx - sx * sx
    var_y = n * syy - sy * sy
    defined = (n >= 2) & (var_x > 0) & (var_y > 0)
    return F.when(defined, cov.cast("double")
                  / F.sqrt(var_x.cast("double") * var_y.cast("double")))
