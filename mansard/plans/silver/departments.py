"""Nationwide sales cleaning, with the output partitioned by department."""

from pyspark.sql import DataFrame, SparkSession

from mansard.plans.silver.transactions import SaleScope, deduplicate_sales
from mansard.sources import inputs
from mansard.sources.scratch import get_output_dir
from mansard.sources.tables import PartitionedTable


class NationalSales:
    """Silver sales table for all departments. Omits the district, which applies only to Paris."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, "code_departement")

    def rebuild(self, register: DataFrame, department: str | None = None) -> None:
        """Rebuild only the partition for ``department``, or the whole table if it is None."""
        sales = deduplicate_sales(register, SaleScope(department)).select(
            "code_departement",
            "code_commune",
            "annee_mutation",
            "prix_m2",
            "type_local",
            "nombre_pieces_principales",
        )
        if department is None:
            self.table.replace(sales)
        else:
            self.table.replace_partition(department, sales)

    def read(self, department: str | None = None) -> DataFrame:
        """Read the partition for ``department``, or the whole table if it is None."""
        return (
            self.table.read()
            if department is None
            else self.table.read_partition(department)
        )


def clean_all_departments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the sales of every department and write one table partitioned by department."""
    sales_table = NationalSales(
        spark, f"{get_output_dir(spark, out_dir)}/silver/national_sales"
    )
    sales_table.rebuild(inputs.register(spark, data_dir))
    return sales_table.read()
