"""The standard normal distribution as column expressions, since Spark has no ``erf``."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hart (1968), approximation 5666: numerator and denominator coefficients, in ascending powers of
# |z|, for the upper tail probability divided by exp(-z^2 / 2).
_CDF_TAIL_COEFFS = (
    (
        220.206867912376,
        221.213596169931,
        112.079291497871,
        33.912866078383,
        6.37396220353165,
        0.700383064443688,
        0.0352624965998911,
    ),
    (
        440.413735824752,
        793.826512519948,
        637.333633378831,
        296.564248779674,
        86.7807322029461,
        16.064177579207,
        1.75566716318264,
        0.0883883476483184,
    ),
)
# Beyond this many standard deviations, the tail probability underflows a double.
_TAIL_CUTOFF = 40.0

# Wichura (1988), algorithm AS 241: numerator and denominator coefficients of the quantile function
# in ascending powers, for the central region, the near tail and the far tail.
_CENTRAL_COEFFS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_NEAR_TAIL_COEFFS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Evaluate a polynomial at ``x`` by Horner's method, given coefficients in ascending powers."""
    result = F.lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        result = result * x + coefficient
    return result


def normal_density(z: Column) -> Column:
    """Evaluate the standard normal PDF at ``z``."""
    return F.exp(z * z / -2) / math.sqrt(2 * math.pi)


def normal_cdf(z: Column) -> Column:
    """Evaluate the standard normal CDF to within 1e-14. ``z`` should be a plain column reference."""
    abs_z = F.abs(z)
    tail = F.when(abs_z > _TAIL_CUTOFF, 0.0).otherwise(
        F.exp(z * z / -2) * _evaluate_rational(abs_z, _CDF_TAIL_COEFFS)
    )
    return F.when(z > 0, 1 - tail).otherwise(tail)


def with_normal_quantile(
    df: DataFrame, probability_column: str, output_column: str
) -> DataFrame:
    """Add the inverse of :func:`normal_cdf` at ``probability_column``; 0 at 0.5, null outside (0, 1).

    The polynomial argument is computed in a temporary column, because inlining it would make the
    generated code too large for the JVM to compile.
    """
    offset = F.col(probability_column) - 0.5
    argument = F.col("_argument")
    is_central = F.abs(offset) <= 0.425
    tail_depth = F.expr(
        f"sqrt(-ln(least({probability_column}, 1 - {probability_column})))"
    )
    quantile = (
        F.when(is_central, offset * _evaluate_rational(argument, _CENTRAL_COEFFS))
        .when(
            tail_depth <= 5,
            F.signum(offset) * _evaluate_rational(argument, _NEAR_TAIL_COEFFS),
        )
        .when(
            tail_depth > 5,
            F.signum(offset) * _evaluate_rational(argument, _FAR_TAIL_COEFFS),
        )
    )
    region_argument = F.when(is_central, 0.180625 - offset * offset).when(
        tail_depth <= 5, tail_depth - 1.6
    )
    prepared_df = df.withColumn(
        "_argument", F.coalesce(region_argument, tail_depth - 5, F.lit(0.0))
    )
    return prepared_df.withColumn(output_column, quantile).drop("_argument")


def _evaluate_rational(
    x: Column, coefficients: tuple[Sequence[float], Sequence[float]]
) -> Column:
    numerator, denominator = coefficients
    return F.try_divide(
        evaluate_polynomial(x, numerator), evaluate_polynomial(x, denominator)
    )
