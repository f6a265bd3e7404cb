"""Jobs that fit models on historical months and persist the parameters for later runs."""

from pyspark.sql import DataFrame

from veragauge.learning import price_correction
from veragauge.sources.warehouse import Warehouse


def correct_prices(
    warehouse: Warehouse, generated: DataFrame, actual: DataFrame | None, since: str
) -> DataFrame:
    """Apply a per-model bias correction to the prices from month ``since`` onward.

    If ``actual`` is given, the correction is fitted on earlier months and written to
    ``price_correction``. Otherwise, the stored correction is used.
    """
    correction_table = warehouse.table("price_correction")
    if actual is not None:
        correction_table.replace(
            price_correction.fit_correction(generated, actual, before=since)
        )
    return price_correction.apply_correction(generated, correction_table.read(), since)


def blend_prices(
    warehouse: Warehouse, generated: DataFrame, actual: DataFrame | None, since: str
) -> DataFrame:
    """Blend the models' prices from month ``since`` onward into one estimate per area and month.

    If ``actual`` is given, the weights are fitted on earlier months and written to
    ``blend_weights``. Otherwise, the stored weights are used.
    """
    weights_table = warehouse.table("blend_weights")
    if actual is not None:
        weights_table.replace(
            price_correction.fit_weights(generated, actual, before=since)
        )
    return price_correction.blend_prices(generated, weights_table.read(), since)
