"""Median price aggregation shared by most market reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mansard.operators.quantiles import group_quantiles


def compute_median_prices(
    sales: DataFrame, keys: Sequence[str], store: bool = True
) -> DataFrame:
    """Compute ``n_sales`` and the exact ``median_prix_m2`` for each group of sales."""
    medians = group_quantiles(sales, keys, "prix_m2", {"median_prix_m2": 0.5}, store)
    return medians.withColumnRenamed("n_values", "n_sales").drop("mean")
