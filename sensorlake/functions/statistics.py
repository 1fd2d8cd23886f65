"""Statistical tests over grouped summaries."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def student_p(t: Column | str, df: Column | str) -> Column:
    """Two-sided p-value of a t statistic with ``df`` degrees of freedom; null if either is null.

    It is an incomplete beta function, evaluated as a continued fraction.
    """

    def beta_share(x: float, rest: float, a: float, b: float) -> float:
        """The regularized incomplete beta function at ``x``, with ``rest = 1 - x`` given apart to keep its digits."""
        if x <= 0 or rest <= 0:
            return float(x > 0)
        if x > (a + 1) / (a + b + 2):
            return 1 - beta_share(rest, x, b, a)
        scale = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log(rest)) / a
        c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1))
        value, m, change = d, 1, 0.0
        while abs(change - 1) > 1e-15 and m < 10_000:
            for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                         -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
                d, c = 1 / (1 + term * d), 1 + term / c
                change = c * d
                value *= change
            m += 1
        return scale * value

    def each(t: pd.Series, df: pd.Series) -> pd.Series:
        return pd.Series([None if pd.isna(x) or pd.isna(n) else beta_share(n / (n + x * x), x * x / (n + x * x), n / 2, 0.5)
                          for x, n in zip(t, df)], dtype="float64")

    return F.pandas_udf(each, "double")(t, df)
