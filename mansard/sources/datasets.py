"""Dataset definitions for the bronze layer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from mansard.schemas import SALE_COLUMNS


@dataclass(frozen=True)
class Dataset:
    """A bronze dataset, identified by its filename prefix."""

    name: str
    prefix: str
    separator: str
    gzipped: bool = False
    required_labels: tuple[str, ...] = ()
    rejects_long_rows: bool = False

    def owns_file(self) -> Column:
        """Check whether ``filename`` belongs to this dataset."""
        return F.col("filename").startswith(self.prefix)


TRANSACTIONS = Dataset(
    "transactions", "valeurs_foncieres", ",", gzipped=True, required_labels=SALE_COLUMNS
)
SOCIAL_HOUSING = Dataset(
    "social_housing", "logements_sociaux", ";", rejects_long_rows=True
)
CENSUS = Dataset("census", "recensement_logement", ";")

CSV_DATASETS = (TRANSACTIONS, SOCIAL_HOUSING)


def per_dataset(
    datasets: Sequence[Dataset], get_value: Callable[[Dataset], object]
) -> Column:
    """Map each ``filename`` to ``get_value(dataset)`` for its dataset, or null if none matches."""
    return F.coalesce(
        *[F.when(dataset.owns_file(), get_value(dataset)) for dataset in datasets]
    )
