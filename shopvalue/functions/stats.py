"""Distribution tails for regression inference, on model-sized numbers.

Only a handful of statistics per fit pass through these functions, on the
driver; none of them touches rows.  The Student t and F tails are regularized
incomplete beta functions, integrated numerically.
"""

from __future__ import annotations

import math

import numpy as np

NODES, WEIGHTS = np.polynomial.legendre.leggauss(20)


def betainc(a: float, b: float, x: float, panels: int = 100) -> float:
    """Regularized incomplete beta I_x(a, b), for a and b of at least 1/2.

    With x = sin(u)^2 the integrand is 2 sin(u)^(2a-1) cos(u)^(2b-1), which is smooth
    and has one peak.  Gauss-Legendre panels cover the part of [0, u] where it is not
    negligible beside its largest value there.
    """
    if x <= 0.0 or x >= 1.0:
        return float(x >= 1.0)

    def log_density(u):
        return (2 * a - 1) * np.log(np.sin(u)) + (2 * b - 1) * np.log(np.cos(u))

    high = math.asin(math.sqrt(x))
    peak = min(high, math.atan2(math.sqrt(2 * a - 1), math.sqrt(2 * b - 1)) or high)
    top = log_density(peak)

    def edge(inside: float, outside: float) -> float:
        for _ in range(60):
            middle = (inside + outside) / 2
            if middle > 0 and log_density(middle) > top - 45:
                inside = middle
            else:
                outside = middle
        return outside

    low = edge(peak, 0.0)
    high = high if log_density(high) > top - 45 else edge(peak, high)
    edges = np.linspace(low, high, panels + 1)
    half = (edges[1:] - edges[:-1])[:, None] / 2
    u = edges[:-1, None] + half * (NODES + 1)
    area = float((half * WEIGHTS * np.exp(log_density(u) - top)).sum())
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return min(1.0, 2 * area * math.exp(float(top) - log_beta))


def t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if math.isnan(t):
        return math.nan
    if math.isinf(t):
        return 0.0
    return betainc(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(q: float, df: float) -> float:
    """Quantile of Student's t (q > 0.5), by bisection on the two-sided tail."""
    target = 2.0 * (1.0 - q)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def f_upper_tail(f: float, d1: float, d2: float) -> float:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    if math.isnan(f):
        return math.nan
    if f <= 0:
        return 1.0
    return betainc(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def skew_z(skew: float, n: float) -> float:
    """D'Agostino's normal score of the sample skewness (needs n >= 8): delta asinh(Y / alpha)."""
    y = skew * math.sqrt((n + 1) * (n + 3) / (6 * (n - 2)))
    kurtosis = 3 * (n**2 + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w_squared = math.sqrt(2 * kurtosis - 2) - 1
    return math.asinh(y * math.sqrt((w_squared - 1) / 2)) / math.sqrt(math.log(w_squared) / 2)


def kurtosis_z(kurt: float, n: float) -> float:
    """Anscombe and Glynn's normal score of the sample kurtosis (not excess).

    A linear function of 1 / chi-square with ``freedom`` degrees matches the first three
    moments of the kurtosis; its cube root is nearly normal.
    """
    mean = 3 * (n - 1) / (n + 1)
    deviation = math.sqrt(24 * n * (n - 2) * (n - 3) / ((n + 3) * (n + 5))) / (n + 1)
    skewness = 6 * (n**2 - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6 + 8 / skewness * (2 / skewness + math.hypot(1, 2 / skewness))
    scale = 1 + (kurt - mean) / deviation * math.sqrt(2 / (freedom - 4))
    if scale == 0:
        return math.nan
    spread = 2 / (9 * freedom)
    return (1 - spread - math.cbrt((1 - 2 / freedom) / scale)) / math.sqrt(spread)


def omnibus(skew: float, kurt: float, n: float) -> float:
    """D'Agostino and Pearson's K^2 = z_skew^2 + z_kurtosis^2."""
    return skew_z(skew, n) ** 2 + kurtosis_z(kurt, n) ** 2
