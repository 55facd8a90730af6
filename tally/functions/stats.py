"""Test statistics and p-values as column expressions.

Spark SQL has no Student-t or normal distribution function, so the p-values
call the special functions of Apache Commons Math, which ships with Spark,
through ``try_reflect``. Reflection cannot run inside an aggregate, so these
expressions are applied to already aggregated rows (a handful per test).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPECIAL = "org.apache.commons.math3.special"


def _call(cls: str, method: str, *args: Column) -> Column:
    return F.try_reflect(F.lit(f"{_SPECIAL}.{cls}"), F.lit(method), *[a.cast("double") for a in args]).cast(
        "double"
    )


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _call("Beta", "regularizedBeta", x, a, b)


def erfc(x: Column) -> Column:
    return _call("Erf", "erfc", x)


def log_gamma(x: Column) -> Column:
    return _call("Gamma", "logGamma", x)


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return regularized_beta(x, df / 2.0, F.lit(0.5))


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= z) for a standard normal Z, capped at 1."""
    return F.least(F.lit(1.0), erfc(z / math.sqrt(2.0)))


def normal_upper_p(z: Column) -> Column:
    """P(Z > z) for a standard normal Z."""
    return erfc(z / math.sqrt(2.0)) / 2.0


def chi_square_upper_p(x: Column, df: Column) -> Column:
    """P(X > x) for the chi-square distribution with ``df`` degrees of freedom."""
    return _call("Gamma", "regularizedGammaQ", df / 2.0, x / 2.0)


def log_choose(n: Column, k: Column) -> Column:
    """log C(n, k) through log-gamma."""
    return log_gamma(n + 1.0) - log_gamma(k + 1.0) - log_gamma(n - k + 1.0)


def welch_columns(
    n_a: Column, mean_a: Column, var_a: Column, n_b: Column, mean_b: Column, var_b: Column
) -> dict[str, Column]:
    """t, df and two-sided p of Welch's unequal-variance t-test from group moments.

    All three are null when a group has fewer than two values or both sample
    variances are zero.
    """
    ua = var_a / n_a
    ub = var_b / n_b
    valid = (n_a >= 2) & (n_b >= 2) & ((var_a > 0) | (var_b > 0))
    t = F.when(valid, (mean_a - mean_b) / F.sqrt(ua + ub))
    df = F.when(valid, (ua + ub) * (ua + ub) / (ua * ua / (n_a - 1) + ub * ub / (n_b - 1)))
    return {"t": t, "df": df}


def welch_p(t: Column, df: Column) -> Column:
    return F.when(t.isNotNull() & df.isNotNull(), student_t_two_sided_p(t, df))
