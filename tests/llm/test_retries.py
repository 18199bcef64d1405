"""Operators that shuffle return the same rows when every task that reads the input fails once."""

import pytest
from pyspark.sql import functions as F

from mansard.llm.near_dedup import near_duplicate_groups
from mansard.llm.substring_dedup import repeated_spans
from mansard.llm.urls import CRAWL_RULES, RULE_SCHEMA, apply_url_rules
from mansard.sources.literals import create_small_dataframe
from tests.comparison import assert_rows_equal, rows_of
from tests.llm.corpora import generate_text, replace_random_words, create_documents_df
from tests.test_retries import inject_transient_failure


def judged_links(docs):
    pages = docs.withColumn(
        "url", F.format_string("http://example.com/en/%d", "doc_id")
    )
    return apply_url_rules(
        pages, create_small_dataframe(docs.sparkSession, CRAWL_RULES, RULE_SCHEMA)
    )


@pytest.mark.parametrize(
    "operator", [near_duplicate_groups, repeated_spans, judged_links]
)
def test_task_retries_do_not_change_results(spark, operator):
    docs = create_documents_df(
        spark,
        [
            replace_random_words(generate_text(seed % 9, 120), seed, 1)
            for seed in range(40)
        ],
    )
    expected = rows_of(operator(docs))
    assert len(expected) > 30
    assert_rows_equal(operator(inject_transient_failure(docs)), expected)
