"""The p-value of the two-sided one-sample Kolmogorov-Smirnov test.

Spark computes the test statistic; the UDF only receives one ``(n, statistic)`` pair per group.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Once n * statistic^2 reaches this threshold, the probability of crossing both bounds is below 1e-7.
_ONE_SIDED_THRESHOLD = 2.2


def ks_p_value(n: Column, statistic: Column) -> Column:
    """Return the p-value of a KS ``statistic`` for sample size ``n``; null for a null statistic."""

    @F.pandas_udf("double")
    def p_values(sample_sizes: pd.Series, statistics: pd.Series) -> pd.Series:
        results = [
            math.nan if math.isnan(stat) else ks_survival(int(size), stat)
            for size, stat in zip(sample_sizes, statistics, strict=True)
        ]
        return pd.Series(results, dtype="float64")

    return p_values(n, statistic)


def ks_survival(n: int, statistic: float) -> float:
    """Evaluate the KS survival function, ``P(D >= statistic)``, for sample size ``n``."""
    if statistic >= 1:
        return 0.0
    if n * statistic <= 0.5:
        return 1.0
    if statistic >= 0.5 or n * statistic**2 >= _ONE_SIDED_THRESHOLD:
        p_value = 2 * _one_sided_survival(n, statistic)
    else:
        p_value = 1 - _exact_cdf(n, statistic)
    return min(max(p_value, 0.0), 1.0)


def _log_factorials(n: int) -> np.ndarray:
    return np.concatenate(([0.0], np.log(np.arange(1, n + 1)).cumsum()))


def _one_sided_survival(n: int, statistic: float) -> float:
    """Compute the one-sided survival function with the formula of Birnbaum and Tingey (1951)."""
    j = np.arange(n)
    j = j[statistic + j / n < 1]
    boundary = statistic + j / n
    log_factorials = _log_factorials(n)
    log_binomials = log_factorials[n] - log_factorials[j] - log_factorials[n - j]
    log_terms = (
        log_binomials + (j - 1) * np.log(boundary) + (n - j) * np.log1p(-boundary)
    )
    return float(statistic * np.exp(log_terms).sum())


def _exact_cdf(n: int, statistic: float) -> float:
    """Compute the CDF with Durbin's matrix formula, as in Marsaglia, Tsang and Wang (2003)."""
    k = math.ceil(n * statistic)
    h, size = k - n * statistic, 2 * k - 1
    offsets = np.subtract.outer(np.arange(size), np.arange(size)) + 1
    matrix = (offsets >= 0).astype(float)
    h_powers = h ** np.arange(1, size + 1)
    matrix[:, 0] -= h_powers
    matrix[-1, :] -= h_powers[::-1]
    matrix[-1, 0] += max(2 * h - 1, 0) ** size
    # Dividing by e turns the entries into Poisson probabilities, whose powers cannot overflow.
    matrix *= np.exp(-1 - _log_factorials(size)[offsets.clip(0)])
    central_entry = np.linalg.matrix_power(matrix, n)[k - 1, k - 1]
    return float(central_entry * math.exp(math.lgamma(n + 1) + n - n * math.log(n)))
