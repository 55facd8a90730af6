"""Fragments for the reference SQL of the jobs (DuckDB dialect).

The reference SQL states what a job returns over the same tables, registered
as views under their names, so tests can compare the Spark result with an
independent computation. Time columns are UTC instants; ``timezone('UTC', c)``
turns them into plain UTC timestamps. DuckDB has no Student-t or normal
distribution function, so p-values integrate the densities with Simpson's
rule (2,000 steps): for Student's t, P(|T| >= |t|) = 1 - 2c times the integral
of cos(u)^(df-1) from 0 to atan(|t|/sqrt(df)), c = Gamma((df+1)/2) /
(sqrt(pi) Gamma(df/2)).
"""

from __future__ import annotations

import datetime as dt


def utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def next_day(day: str) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()


def days_before(day: str, n: int) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=n)).isoformat()


def simpson_weight(i: str = "i", steps: int = 2000) -> str:
    return f"CASE WHEN {i} = 0 OR {i} = {steps} THEN 1 WHEN {i} % 2 = 1 THEN 4 ELSE 2 END"


def student_t_p(t: str = "t", df: str = "df") -> str:
    """Two-sided Student-t p-value of the columns ``t`` and ``df`` of the current row."""
    theta = f"atan(abs({t}) / sqrt({df}))"
    integral = (
        f"(SELECT sum({simpson_weight()} * pow(cos(i * {theta} / 2000), {df} - 1)) "
        f"FROM range(0, 2001) r(i)) * {theta} / 6000"
    )
    c = f"exp(lgamma(({df} + 1) / 2) - lgamma({df} / 2)) / sqrt(pi())"
    return f"CASE WHEN {t} IS NULL OR {df} IS NULL THEN NULL ELSE greatest(0.0, least(1.0, 1 - 2 * {c} * {integral})) END"


def normal_integral(z: str) -> str:
    """Integral of the standard normal density from 0 to ``z`` (negative for negative z)."""
    return (
        f"(SELECT sum({simpson_weight()} * exp(-pow(i * {z} / 2000, 2) / 2)) FROM range(0, 2001) r(i))"
        f" * {z} / 6000 / sqrt(2 * pi())"
    )


def normal_two_sided_p(z: str = "z") -> str:
    return f"CASE WHEN {z} IS NULL THEN NULL ELSE least(1.0, 1 - 2 * {normal_integral(z)}) END"


def normal_upper_p(z: str = "z") -> str:
    return f"CASE WHEN {z} IS NULL THEN NULL ELSE 0.5 - {normal_integral(z)} END"


def welch_select(keys: str = "") -> str:
    """Select t, df from a ``mom`` CTE holding n_a, n_b, mean_a, mean_b, var_a, var_b."""
    valid = "n_a >= 2 AND n_b >= 2 AND (var_a > 0 OR var_b > 0)"
    ua, ub = "(var_a / n_a)", "(var_b / n_b)"
    return (
        f"SELECT {keys}n_a, n_b, mean_a, mean_b, "
        f"CASE WHEN {valid} THEN (mean_a - mean_b) / sqrt({ua} + {ub}) END AS t, "
        f"CASE WHEN {valid} THEN pow({ua} + {ub}, 2) / (pow({ua}, 2) / (n_a - 1) + pow({ub}, 2) / (n_b - 1)) END AS df "
        "FROM mom"
    )


def user_ctr_cte(start: str, end: str, groups, extra_keys: str = "", where: str = "") -> str:
    """``units`` CTE: likes, views and ctr per (extra keys, exp_group, user_id)."""
    group_list = ", ".join(str(g) for g in groups)
    group_filter = f" AND exp_group IN ({group_list})" if groups else ""
    return f"""units AS (
  SELECT {extra_keys}exp_group, user_id,
         CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
         CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
         CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
              ELSE CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) / count(*) FILTER (WHERE action = 'view')
         END AS ctr
  FROM feed_actions
  WHERE {utc('time')} >= TIMESTAMP '{start}' AND {utc('time')} < TIMESTAMP '{next_day(end)}'{group_filter}{where}
  GROUP BY ALL)"""
