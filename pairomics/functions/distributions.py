"""Tail probabilities of the normal, t and hypergeometric distributions, which Spark lacks."""

import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

CLOSED_FORM_DOF = 2
"""Maximum degrees of freedom supported by :func:`closed_form_t_p_value`."""


@F.pandas_udf(DoubleType())
def normal_tail(z: pd.Series) -> pd.Series:
    """Return the two-sided p-value of a standard normal ``z``."""
    return (z.abs() / math.sqrt(2)).map(math.erfc)


def closed_form_t_p_value(t: str, dof: str) -> str:
    """Return the two-sided p-value of ``t`` for 1 or 2 degrees of freedom, without a Python UDF."""
    root = f"sqrt({t} * {t} + 2)"
    return f"IF({dof} = 1, 2 * atan2(1, abs({t})) / pi(), 2 / ({root} * ({root} + abs({t}))))"


@F.pandas_udf(DoubleType())
def t_tail(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Return the two-sided p-value of ``t`` for any degrees of freedom; 0 for infinite ``t``."""
    p = pd.Series(np.where(np.isinf(t), 0.0, np.nan))
    is_valid = (np.isfinite(t) & (dof > 0)).to_numpy()
    p[is_valid] = _two_sided_t_p_value(t.to_numpy()[is_valid], dof.to_numpy()[is_valid])
    return p


def _two_sided_t_p_value(t: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """Evaluate the regularized incomplete beta I_x(dof / 2, 1 / 2) at x = dof / (dof + t^2)."""
    half_dof = dof / 2
    radius = np.hypot(t, np.sqrt(dof))
    cosine = np.sqrt(dof) / radius
    sine = np.abs(t) / radius
    scale = cosine**dof * sine * _gamma_ratio(half_dof) / math.sqrt(math.pi)

    # The continued fraction converges quickly only in the tail; elsewhere use the complement.
    in_tail = cosine**2 < (half_dof + 1) / (half_dof + 2.5)
    a = np.where(in_tail, half_dof, 0.5)
    b = np.where(in_tail, 0.5, half_dof)
    beta_ratio = scale / (
        a * _beta_continued_fraction(a, b, np.where(in_tail, cosine, sine) ** 2)
    )
    return np.where(in_tail, beta_ratio, 1 - beta_ratio)


def _gamma_ratio(x: np.ndarray) -> np.ndarray:
    """Compute Gamma(x + 1/2) / Gamma(x) from its asymptotic series at a larger argument."""
    shift = 16
    z = x + shift
    series = np.polyval([-31 / 18432, 17 / 14336, -1 / 640, 1 / 192, -1 / 8], z**-2) / z
    return (
        np.sqrt(z)
        * np.exp(series)
        * math.prod((x + n) / (x + n + 0.5) for n in range(shift))
    )


def _beta_continued_fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Evaluate the continued fraction 1 + d1 / (1 + d2 / ...) of DLMF 8.17.22 by Lentz's method."""
    value = np.ones_like(x)
    c = np.ones_like(x)
    d = np.zeros_like(x)
    for n in count(1):
        m = n // 2
        numerator = -(a + m) * (a + b + m) if n % 2 else m * (b - m)
        term = numerator * x / ((a + n - 1) * (a + n))
        c, d = 1 + term / c, 1 / (1 + term * d)
        value *= c * d
        if n % 2 and not (np.abs(c * d - 1) > 1e-14).any():
            return value


@F.pandas_udf(DoubleType())
def hypergeometric_tail(
    observed: pd.Series, marked: pd.Series, drawn: pd.Series, population: pd.Series
) -> pd.Series:
    """Return P(X >= ``observed``) for ``drawn`` draws from ``population`` with ``marked`` successes.

    This is equivalent to a one-sided Fisher exact test on the 2x2 contingency table of the counts.
    Terms are summed away from the mean, where they decay quickly, so the complement is used below
    the mean.
    """
    both = observed.to_numpy(float)
    only_marked = marked.to_numpy(float) - both
    only_drawn = drawn.to_numpy(float) - both
    neither = population.to_numpy(float) - both - only_marked - only_drawn
    above_mean = both * neither > only_marked * only_drawn
    complement_table = [only_marked + 1, both - 1, neither - 1, only_drawn + 1]
    table = np.where(
        above_mean, [both, only_marked, only_drawn, neither], complement_table
    )

    is_valid = (table >= 0).all(axis=0)
    tail = np.zeros_like(both)
    tail[is_valid] = _hypergeom_upper_tail(*table[:, is_valid])
    return pd.Series(np.where(above_mean, tail, 1 - tail))


def _hypergeom_upper_tail(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return P(X >= ``a``) for the contingency table [[a, b], [c, d]] with fixed margins."""
    total = np.ones_like(a)
    term = np.ones_like(a)
    rows = np.arange(len(a))
    for step in count():
        term *= (
            (b[rows] - step)
            * (c[rows] - step)
            / ((a[rows] + step + 1) * (d[rows] + step + 1))
        )
        total[rows] += term
        rows = rows[term > 1e-18]
        term = term[term > 1e-18]
        if not len(rows):
            return np.exp(_hypergeom_log_pmf(a, b, c, d) + np.log(total))


def _hypergeom_log_pmf(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return the log probability of the table, using the saddle-point form of Loader (2000).

    The large terms of its nine factorials cancel analytically, so it stays precise for huge counts.
    """
    log_pmf = sum(
        map(_stirling_remainder, (a + b, c + d, a + c, b + d))
    ) - _stirling_remainder(a + b + c + d)
    for cell, same_row, same_col, opposite in (
        (a, b, c, d),
        (b, a, d, c),
        (c, d, a, b),
        (d, c, b, a),
    ):
        margins = ((cell + same_row) * (cell + same_col)).clip(min=1)
        relative_deviation = np.where(
            cell > 0, (cell * opposite - same_row * same_col) / margins, 0
        )
        log_pmf -= _stirling_remainder(cell) + cell * np.log1p(relative_deviation)
    return log_pmf


def _stirling_remainder(n: np.ndarray) -> np.ndarray:
    """Compute ``ln(n!) - (n ln n - n)``, by Stirling's series where it reaches double precision."""
    exact = np.array([math.lgamma(i + 1) - i * math.log(i or 1) + i for i in range(64)])
    large_n = n.clip(min=len(exact))
    series = np.log(2 * np.pi * large_n) / 2 + 1 / (12 * large_n)
    series += 1 / (1260 * large_n**5) - 1 / (360 * large_n**3)
    return np.where(n < len(exact), exact.take(n.astype(np.int64), mode="clip"), series)
