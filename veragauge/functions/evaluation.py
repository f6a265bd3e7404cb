"""Control over how often Spark evaluates an expensive expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` as a top-level column that is evaluated once per row.

    Predicate pushdown inlines a column's expression into every filter on it, which would repeat
    expensive parsing. A generator that yields exactly one row acts as an optimization barrier.
    """
    return F.explode(F.array(expression))
