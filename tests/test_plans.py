"""Test physical plan properties that only matter at scale."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from mansard.operators.ordering import top_per_group
from mansard.operators.skew import lookup_join
from mansard.plans.models.valuation import price_estimate_model
from mansard.plans.quality.suspicion import suspicious_sales
from mansard.plans.silver.deeds import read_home_sales
from mansard.plans.silver.housing import clean_housing
from mansard.plans.silver.transactions import read_priced_sales
from mansard.schemas import SALE_COLUMNS
from mansard.session import MAX_BROADCAST_BYTES
from mansard.sources import inputs
from mansard.sources.scratch import new_scratch_dir, scratch_scope
from tests.builders import settings


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_priced_sales_pushes_down_filters_and_shuffles_once(spark, sample_dir, capsys):
    plan = get_query_plan(read_priced_sales(spark, sample_dir), capsys)
    assert count_plan_nodes(plan, "Exchange") == 1
    assert (
        "EqualTo(code_departement,75)" in plan
        and "EqualTo(nature_mutation,Vente)" in plan
    )
    read_schema = re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    assert set(re.findall(r"(\w+):", read_schema)) == set(SALE_COLUMNS)


def test_housing_and_home_sales_need_one_shuffle(spark, sample_dir, capsys):
    housing_df = clean_housing(inputs.housing(spark, sample_dir))
    for df in (housing_df, read_home_sales(spark, sample_dir)):
        assert count_plan_nodes(get_query_plan(df, capsys), "Exchange") == 1


def test_home_sales_prunes_unused_columns_before_shuffle(spark, sample_dir, capsys):
    plan = get_query_plan(
        read_home_sales(spark, sample_dir).select("code_commune", "prix_m2"), capsys
    )
    shuffled_columns = set(re.findall(r"partial_min\((\w+)#", plan))
    assert shuffled_columns == {
        "digest",
        "sale_date",
        "code_departement",
        "code_commune",
        "price",
        "area",
    }


def test_top_per_group_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    top_df = top_per_group(
        inputs.housing(spark, sample_dir), ["bailleur"], ["identifiant"], 3, "rank"
    )
    assert re.search(r"row_number\(\), 3, Partial", get_query_plan(top_df, capsys))


def test_lookup_join_broadcasts_only_within_size_limit(spark, sample_dir, capsys):
    def count_broadcasts(limit: int) -> int:
        with settings(spark, {MAX_BROADCAST_BYTES.key: str(limit)}):
            census_df = inputs.census(spark, sample_dir).select(
                "code_commune", "nom_commune"
            )
            joined_df = lookup_join(
                inputs.register(spark, sample_dir), census_df, ["code_commune"]
            )
            return count_plan_nodes(
                get_query_plan(joined_df, capsys), "BroadcastExchange"
            )

    assert (count_broadcasts(limit=1_000_000), count_broadcasts(limit=1000)) == (1, 0)


@pytest.mark.parametrize("job", [suspicious_sales, price_estimate_model])
def test_disabling_broadcast_adds_no_sales_materializations(spark, sample_dir, job):
    def count_materializations(limit: int) -> int:
        with settings(spark, {MAX_BROADCAST_BYTES.key: str(limit)}), scratch_scope(
            spark
        ):
            job(spark, sample_dir)
            scratch_dir = Path(
                new_scratch_dir(spark, "any").removeprefix("file:")
            ).parent
            part_files = [
                next(step_dir.glob("*.parquet"))
                for step_dir in scratch_dir.glob("step-*")
            ]
            return sum(
                "id_mutation" in pq.read_schema(part_file).names
                for part_file in part_files
            )

    assert count_materializations(limit=0) == count_materializations(limit=10**9) <= 2
