"""Check whether generated prices reproduce a market's historical price regimes.

Spark aggregates the actual and generated prices for each model and area into histograms with fixed
log-scale bins. Gaussian mixtures are then fitted to the histograms on the executors, so the cost of
fitting does not depend on the number of runs.
"""

import sys
from itertools import count

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veragauge.operators.cleaning import filter_valid_rows
from veragauge.operators.pairing import join_actual_prices

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Histogram bin width in log price. Also the minimum standard deviation of a regime.
_BIN_WIDTH = 0.02
# A fit has converged when an iteration improves its log-likelihood per month by less than this.
_TOLERANCE = 1e-6


def price_regimes(generated: DataFrame, actual: DataFrame) -> DataFrame:
    """Return one row per model, area, ``origin`` (``actual`` or ``generated``) and ``regime``.

    Regimes are numbered by ascending price and have a ``weight``, ``typical_price`` and
    ``log_spread``. ``regimes`` is the regime count, selected by the Bayesian information criterion
    (BIC) with no upper limit. ``regimes_lost`` is the actual count minus the generated count. Both
    origins cover the ``months`` in which the model produced a valid price, weighted equally.
    """
    series_keys = ["model", "area"]
    binned_prices = join_actual_prices(filter_valid_rows(generated), actual).selectExpr(
        *series_keys,
        "month",
        f"rint(ln(actual_cents / 100) / {_BIN_WIDTH}) AS actual",
        f"rint(ln(price_usd) / {_BIN_WIDTH}) AS generated",
    )
    monthly_count = F.sum("count").over(Window.partitionBy(*series_keys, "month"))
    histograms = (
        binned_prices.groupBy(*binned_prices.columns)
        .count()
        .repartition(*series_keys)
        .withColumn("mass", F.col("count") / monthly_count)
        .unpivot([*series_keys, "mass"], ["actual", "generated"], "origin", "bin")
        .groupBy(*series_keys, "origin", "bin")
        .agg(F.round(F.sum("mass"), 12).alias("mass"))
        .groupBy(*series_keys, "origin")
        .agg(
            F.round(F.sum("mass")).cast("bigint").alias("months"),
            F.sort_array(F.collect_list(F.struct("bin", "mass"))).alias("bins"),
        )
    )

    @F.pandas_udf("array<array<double>>")
    def fit_mixtures_udf(bins: pd.Series, masses: pd.Series) -> pd.Series:
        return pd.Series(_select_best_mixtures(bins.tolist(), masses.tolist()))

    fitted = histograms.withColumn("mixture", fit_mixtures_udf("bins.bin", "bins.mass"))
    signed_size = F.expr("size(mixture) * if(origin = 'actual', 1, -1)")
    return (
        fitted.withColumn(
            "regimes_lost", F.sum(signed_size).over(Window.partitionBy(*series_keys))
        )
        .select("*", F.posexplode("mixture").alias("regime", "part"))
        .selectExpr(
            *series_keys,
            "origin",
            "regime",
            "months",
            "size(mixture) AS regimes",
            "int(regimes_lost)",
            "part[2] AS weight",
            "exp(part[0]) AS typical_price",
            "part[1] AS log_spread",
        )
    )


def _select_best_mixtures(
    bins: list[np.ndarray], masses: list[np.ndarray]
) -> list[list]:
    """Return the (mean, stddev, weight) components of each histogram's lowest-BIC mixture.

    The histogram's own likelihood is an upper bound for any mixture, so components are added until
    even that bound could not improve the BIC.
    """
    months = np.array([mass.sum() for mass in masses])
    max_loglik = np.array(
        [mass @ np.log(mass / mass.sum() / _BIN_WIDTH) for mass in masses]
    )
    best_fits = [(np.inf, [])] * len(bins)
    for k in count(1):
        rows = np.flatnonzero(
            _compute_bic(max_loglik, months, k) < [fit[0] for fit in best_fits]
        )
        if not len(rows):
            return [components for _, components in best_fits]
        fits = _fit_mixtures(
            [bins[row] for row in rows], [masses[row] for row in rows], k
        )
        for row, fit in zip(rows, fits, strict=True):
            best_fits[row] = min(best_fits[row], fit)


def _compute_bic(loglik: np.ndarray, months: np.ndarray, k: int) -> np.ndarray:
    return (3 * k - 1) * np.log1p(months) - 2 * loglik


def _fit_mixtures(
    bins: list[np.ndarray], masses: list[np.ndarray], k: int
) -> list[tuple[float, list]]:
    """Fit a ``k``-component mixture to each histogram and return its BIC and sorted components.

    Histograms are concatenated and updated as one batch; each is removed once it converges. The
    likelihood is non-decreasing and bounded, so convergence is guaranteed.
    """
    lengths = np.array([len(histogram) for histogram in bins])
    x = np.concatenate(bins) * _BIN_WIDTH
    mass = np.concatenate(masses)
    # Initialise responsibilities by splitting the non-empty bins evenly across components.
    labels = np.concatenate([np.arange(length) * k // length for length in lengths])
    resp = (labels == np.arange(k)[:, None]) + 1e-9
    rows = np.arange(len(bins))
    prev_loglik = -np.inf
    fits = [None] * len(bins)
    while len(rows):
        resp, loglik, months, components = _run_em_step(x, mass, lengths, resp)
        is_active = loglik - prev_loglik > _TOLERANCE * months
        bic = _compute_bic(loglik, months, k)
        for i in np.flatnonzero(~is_active):
            fits[rows[i]] = bic[i], sorted(components[i].tolist())
        active_bins = np.repeat(is_active, lengths)
        x = x[active_bins]
        mass = mass[active_bins]
        resp = resp[:, active_bins]
        rows, lengths, prev_loglik = (
            rows[is_active],
            lengths[is_active],
            loglik[is_active],
        )
    return fits


def _run_em_step(
    x: np.ndarray, mass: np.ndarray, lengths: np.ndarray, resp: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run one expectation-maximisation (EM) step.

    Returns the updated responsibilities per bin, and the log-likelihood, month count and
    components per histogram.
    """
    starts = lengths.cumsum() - lengths

    def sum_by_histogram(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts, axis=-1)

    def expand_to_bins(values: np.ndarray) -> np.ndarray:
        return np.repeat(values, lengths, axis=-1)

    weighted_resp = resp * mass
    months = sum_by_histogram(mass)
    component_mass = sum_by_histogram(weighted_resp)
    mean = sum_by_histogram(weighted_resp * x) / component_mass
    sq_diff = (x - expand_to_bins(mean)) ** 2
    variance = np.maximum(
        sum_by_histogram(weighted_resp * sq_diff) / component_mass, _BIN_WIDTH**2
    )
    amplitude = component_mass / months / np.sqrt(2 * np.pi * variance)
    density = (
        expand_to_bins(amplitude) * np.exp(-sq_diff / expand_to_bins(2 * variance))
        + 1e-200
    )
    loglik = sum_by_histogram(mass * np.log(density.sum(axis=0)))
    components = np.stack([mean, np.sqrt(variance), component_mass / months]).T
    return density / density.sum(axis=0), loglik, months, components
