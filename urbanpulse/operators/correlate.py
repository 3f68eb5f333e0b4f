"""Relating series: Pearson correlation, least-squares line and least squares on several series.

The correlation and fit are written with the ``regr_*`` aggregates, which
skip pairs with a null side, and ``try_divide``, so a constant series or too
few pairs gives null instead of a division error under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A series counts as determined by the others if less than this share of its variance is its own.
DEPENDENT = 1e-10


def pearson(x: str, y: str) -> Column:
    """Pearson correlation of two columns; null when undefined."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` with its R^2.

    One row: ``n, slope, intercept, r2``.  Slope and intercept are null with
    fewer than two pairs or a constant ``x``; ``r2`` is also null when ``y``
    is constant.
    """
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    slope = F.try_divide(sxy, sxx)
    return df.agg(
        F.regr_count(y, x).alias("n"),
        slope.alias("slope"),
        (F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)).alias("intercept"),
        F.try_divide(sxy * sxy, sxx * syy).alias("r2"),
    )


def least_squares(df: DataFrame, y: str, xs: Sequence[str]) -> dict[str, float | int | None]:
    """Fits ``y`` on all of ``xs`` together; rows with a null in any of them are left out.

    Returns ``n``, ``intercept``, one coefficient for each name in ``xs`` and
    ``r2``, which is null when ``y`` is constant.  All but ``n`` are null where
    the fit is not unique: with too few rows, or a series that is constant or
    a combination of the others.

    Spark reduces the rows to their means and covariances; only those reach
    the driver.
    """
    names = [*xs, y]
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    moments = df.dropna(subset=names).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*(F.avg(name).cast("double") for name in names)).alias("means"),
        F.array(*(F.covar_pop(names[i], names[j]) for i, j in pairs)).alias("covariances"),
    ).first()
    fit = {"n": moments.n, "intercept": None, **dict.fromkeys(xs), "r2": None}
    if moments.n <= len(xs):
        return fit
    covariance = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, moments.covariances):
        covariance[i, j] = covariance[j, i] = value
    spread = np.sqrt(np.diag(covariance))
    # Rounding gives a constant series a spread of its own, tiny against its mean.
    varies = spread > 1e-12 * np.abs(moments.means)
    if not varies[:-1].all():
        return fit
    scale = np.where(varies, spread, 1.0)
    correlation = covariance / np.outer(scale, scale)
    among, with_y = correlation[:-1, :-1], correlation[:-1, -1] * varies[-1]
    if np.linalg.eigvalsh(among)[0] < DEPENDENT:
        return fit
    standard = np.linalg.solve(among, with_y)
    effects = standard * scale[-1] / scale[:-1]
    fit |= dict(zip(xs, map(float, effects)))
    fit["intercept"] = float(moments.means[-1] - effects @ np.array(moments.means[:-1]))
    fit["r2"] = float(standard @ with_y) if varies[-1] else None
    return fit
