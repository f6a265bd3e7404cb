"""Sums and rounding that are unaffected by row order or floating-point error.

Means of whole-dollar amounts often produce exact rounding ties, and a model may return any 64-bit
integer. These helpers build SQL strings so that stored views and DataFrame code can share them.
"""

_LIMB_BASE = 2**32
_INTEGER_DECIMAL_TYPE = "DECIMAL(38, 0)"
_GUARD_DIGITS = 8
# For dividends below this limit, double division cannot fall on the wrong side of a rounding tie.
_EXACT_DOUBLE_LIMIT = 2**50


def exact_sum(expr: str) -> str:
    """Build a SQL aggregate that sums a BIGINT into a decimal, so extreme values cannot overflow.

    The high and low 32-bit limbs are summed separately. This keeps the aggregation buffer in
    primitive longs, which is several times faster than summing decimals.
    """
    return f"(CAST(sum(({expr}) div {_LIMB_BASE}) AS {_INTEGER_DECIMAL_TYPE}) * {_LIMB_BASE} + sum(({expr}) % {_LIMB_BASE}))"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """Build SQL for the exact quotient of two integers, rounded half away from zero.

    The result is a BIGINT for zero places and a DOUBLE for one to five. A zero divisor gives null.
    """
    scaled_ratio = (
        f"try_divide(double({numerator}) * {10**places}, double({denominator}))"
    )
    double_sql = f"bigint({scaled_ratio} + sign({scaled_ratio}) / 2)" + (
        f" / {10**places}" if places else ""
    )

    scale_factor = 10 ** (places + 1)
    dividend = f"(CAST({numerator} AS {_INTEGER_DECIMAL_TYPE}) * {scale_factor})"
    divisor = f"CAST({denominator} AS {_INTEGER_DECIMAL_TYPE})"
    # Decimal division rounds implicitly, so truncate to one extra digit to avoid rounding twice.
    truncated = f"try_divide({dividend} - try_mod({dividend}, {divisor}), {divisor} * {scale_factor})"
    decimal_sql = f"try_cast(round({truncated}, {places}) AS {_result_type(places)})"
    return f"if(abs(double({numerator})) < {_EXACT_DOUBLE_LIMIT // 10**places}, {double_sql}, {decimal_sql})"


def remove_float_noise(expr: str, places: int = 2) -> str:
    """Build SQL that rounds a DOUBLE to ``places`` plus guard digits, for stable comparisons."""
    return f"round({expr}, {places + _GUARD_DIGITS})"


def round_half_up(expr: str, places: int) -> str:
    """Build SQL that rounds a DOUBLE half away from zero, tolerating float error near ties."""
    return f"try_cast(round({remove_float_noise(expr, places)}, {places}) AS {_result_type(places)})"


def stable_dispersion(agg_func: str, expr: str) -> str:
    """Build a variance or standard deviation aggregate that is exactly 0 for a constant group."""
    return f"({agg_func}({expr}) * if(min({expr}) = max({expr}), 0, 1))"


def _result_type(places: int) -> str:
    return "DOUBLE" if places else "BIGINT"
