"""Reproducible sampling and resampling. Randomness comes from hashes of IDs, not from row order."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veragauge.functions.arithmetic import remove_float_noise
from veragauge.operators.grouping import join_group_summary
from veragauge.operators.pairing import join_actual_prices
from veragauge.scratch import materialize

# With fewer runs, a bootstrap interval would not achieve its nominal confidence level.
MIN_RUNS = 30


def balanced_sample(
    df: DataFrame,
    id_column: str,
    by: Sequence[str],
    sample_size: int = 100,
    seed: int = 42,
) -> DataFrame:
    """Uniformly sample ``sample_size`` rows from each group, numbered by ``draw`` in ID order.

    The rows with the lowest seeded ID hashes are selected. A cutoff derived from the group size
    pre-filters them, so only a few more rows than needed are shuffled (Meng, 2013).
    """
    # By the Chernoff bound, the probability of getting too few candidates is under e^-50.
    expected_candidates = sample_size + 50 + math.sqrt(2500 + 100 * sample_size)
    cutoffs = materialize(
        df.groupBy(*by).agg((expected_candidates / F.count("*")).alias("_cutoff"))
    )
    id_hash = F.xxhash64(F.lit(seed).cast("bigint"), id_column)
    candidates = join_group_summary(df, cutoffs, by).filter(
        id_hash / 2.0**64 + 0.5 <= F.col("_cutoff")
    )
    group_window = Window.partitionBy(*by)
    return (
        candidates.withColumn(
            "draw", F.row_number().over(group_window.orderBy(id_hash, id_column))
        )
        .filter(F.col("draw") <= sample_size)
        .withColumn("draw", F.row_number().over(group_window.orderBy(id_column)))
        .drop("_cutoff")
    )


def bootstrap_mape_interval(
    generated: DataFrame,
    actual: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = 42,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each model's MAPE by resampling whole runs.

    Errors within a run are not independent, so runs are resampled instead of rows. Each run gets a
    hash-derived Poisson weight in each resample (Hanley and MacGibbon, 2006). A resample is then a
    weighted sum, which is partially aggregated before the shuffle.
    """
    run_totals = (
        join_actual_prices(generated.filter("price_usd IS NOT NULL"), actual)
        .groupBy("model", "run_id")
        .agg(F.sum("pct_error").alias("total"), F.count("*").alias("errors"))
    )
    # Resample 0 is the original sample.
    resampled = run_totals.withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
    )
    is_original = F.col("resample") == 0
    weight = F.when(is_original, 1).otherwise(
        _poisson_from_hash(F.xxhash64(F.lit(seed), "run_id", "resample"))
    )
    means = resampled.withColumn("times", weight).groupBy("model", "resample")
    means = means.agg(
        F.count("*").alias("runs"),
        F.expr("try_divide(sum(times * total), sum(times * errors)) AS mean"),
    )
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]
    interval = F.percentile(
        F.when(~is_original & (F.col("runs") >= MIN_RUNS), F.col("mean")), quantiles
    )
    model_stats = means.groupBy("model", "runs").agg(
        F.max(F.when(is_original, F.col("mean"))).alias("mape_pct"),
        interval.alias("ci"),
    )
    return model_stats.selectExpr(
        "model",
        "runs",
        "mape_pct",
        f"{remove_float_noise('ci[0]')} ci_low",
        f"{remove_float_noise('ci[1]')} ci_high",
    )


def _poisson_from_hash(hash_value: Column) -> Column:
    """Map a 64-bit hash to a Poisson(1) count, capped at 17 by the limits of double precision."""
    uniform = hash_value / 2.0**64 + 0.5
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(17))
    poisson_count = F.when(F.lit(False), 0)
    for count, bound in enumerate(cdf):
        poisson_count = poisson_count.when(uniform < bound, count)
    return poisson_count.otherwise(17)
