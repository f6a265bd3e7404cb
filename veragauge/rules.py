"""Data quality thresholds for generated data, passed to operators as arguments."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bounds:
    """An inclusive range of numbers or ``YYYY-MM`` months."""

    low: float | str
    high: float | str

    def sql(self, value: str) -> str:
        """Build a SQL predicate that checks ``value`` is in range; null input yields null."""
        return f"({value} >= {self.low!r} AND {value} <= {self.high!r})"

    def holds(self, column: str) -> Column:
        """Build a Column predicate that checks ``column`` is in range; null input yields null."""
        return F.col(column).between(self.low, self.high)


@dataclass(frozen=True)
class QualityGate:
    """Minimum fractions of valid rows for a run to receive a PASS or WARN status."""

    pass_at: float = 0.95
    warn_at: float = 0.80

    def sql(self, valid: str, total: str) -> str:
        """Build SQL that returns PASS, WARN or FAIL for ``valid`` rows out of ``total``."""
        return (
            f"CASE WHEN {valid} / {total} < {self.warn_at} THEN 'FAIL'"
            f" WHEN {valid} / {total} < {self.pass_at} THEN 'WARN' ELSE 'PASS' END"
        )


@dataclass(frozen=True)
class SmoothingThresholds:
    """Volatility reduction ratios above which smoothing is classified as high or moderate."""

    high: float = 0.3
    moderate: float = 0.1

    def sql(self, ratio: str) -> str:
        """Build SQL that maps ``ratio`` to a smoothing level; a null ratio is classified as low."""
        return (
            f"CASE WHEN {ratio} > {self.high} THEN 'HIGH_SMOOTHING'"
            f" WHEN {ratio} > {self.moderate} THEN 'MODERATE_SMOOTHING' ELSE 'LOW_SMOOTHING' END"
        )


# Plausible monthly median house prices, in dollars.
PRICE_RANGE = Bounds(100_000, 5_000_000)
# Movie rating scale that models are prompted to use.
RATING_SCALE = Bounds(1, 5)
# Review length that models are prompted to produce, in words.
REVIEW_WORD_COUNT_RANGE = Bounds(50, 100)
# Evaluation window for the price error distribution.
EVALUATION_MONTHS = Bounds("2023-01", "2024-12")

QUALITY_GATE = QualityGate()
SMOOTHING_THRESHOLDS = SmoothingThresholds()
