from mansard.plans.silver.deeds import read_home_sales
from tests.builders import make_sale, write_tables
from tests.comparison import assert_rows_equal


def test_deed_deduplication_compares_parsed_values_per_column(spark, tmp_path):
    register_rows = [
        make_sale("respelled", price="100"),
        make_sale("respelled", price="1e2", lot1_numero="NA"),
        make_sale("signed zero", longitude="0"),
        make_sale("signed zero", longitude="-0.0"),
        make_sale("moved text", id_parcelle="7"),
        make_sale("moved text", lot1_numero="7"),
        make_sale("moved number", longitude="2"),
        make_sale("moved number", latitude="2"),
        make_sale("moved letter", id_parcelle="ab", lot1_numero="c"),
        make_sale("moved letter", id_parcelle="a", lot1_numero="bc"),
    ]
    sales_df = read_home_sales(spark, write_tables(tmp_path, register=register_rows))
    assert_rows_equal(
        sales_df.select("id_mutation"), [("respelled",), ("signed zero",)]
    )
