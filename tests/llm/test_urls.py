import random
import re

from pyspark.sql import functions as F

from mansard.llm.urls import (
    ALLOW,
    BLOCK,
    CRAWL_RULES,
    RULE_SCHEMA,
    apply_url_rules,
    url_report,
)
from mansard.sources.literals import create_small_dataframe
from tests.builders import settings
from tests.comparison import assert_rows_equal
from tests.llm.corpora import lower_ascii, read_column

# All hosts and paths are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http:///en/",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/A#b",
    "http://notexample.com/en/",
    "http://example.com:8080/en/",
    "http://example.com./en/",
    "http://.com/",
    "http://É.example.com/en/\n/x",
    "http://example.com/EN/",
    "/go?to=http://a.net/fr/&or=http://b.com/",
    f"http://{'a.' * 20_000}net/es/{'b' * 50_000}",
]

MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "16"}


def brute_force_match_url(url: str | None, rules, default: str = ALLOW) -> tuple:
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, default))[-2:]


def judged(spark, urls, rules, **options):
    pages = create_small_dataframe(
        spark, list(enumerate(urls)), "page_id long, url string"
    )
    return apply_url_rules(
        pages, create_small_dataframe(spark, rules, RULE_SCHEMA), **options
    ).drop("url")


def test_report_matches_brute_force(spark, sample_dir):
    ids, urls = (
        read_column(sample_dir, "pages", column) for column in ("page_id", "url")
    )
    expected = [
        (page_id, *brute_force_match_url(url, CRAWL_RULES))
        for page_id, url in zip(ids, urls)
    ]
    report = url_report(spark, sample_dir)
    assert report.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert_rows_equal(report, expected)


def test_nested_rules_apply_across_range_partitions(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(
            ["a", "ab", "a-b", "é", "𝔞", "com"], k=rng.randint(1, max_labels)
        )
        return ".".join(labels), "".join(
            rng.choices(["/", "/x", "/xy"], k=rng.randrange(3))
        )

    rules = [
        *CRAWL_RULES,
        *((rng.choice([ALLOW, BLOCK]), *generate_host_and_path(3)) for _ in range(150)),
    ]
    urls = [
        *EDGE_CASE_URLS,
        *EDGE_CASE_URLS,
        *("https://" + "".join(generate_host_and_path(5)) for _ in range(3000)),
    ]
    with settings(spark, MANY_PARTITIONS_CONF):
        expected = [
            (page_id, *brute_force_match_url(url, rules, BLOCK))
            for page_id, url in enumerate(urls)
        ]
        assert_rows_equal(judged(spark, urls, rules, default=BLOCK), expected)


def test_skewed_host_is_spread_across_partitions(spark):
    urls = [f"http://example.com/en/{i}" for i in range(4000)]
    with settings(spark, MANY_PARTITIONS_CONF):
        partition_counts = (
            judged(spark, urls, CRAWL_RULES)
            .groupBy(F.spark_partition_id(), "verdict")
            .count()
        )
        sizes = [
            row["count"]
            for row in partition_counts.filter(F.col("verdict") == BLOCK).collect()
        ]
    assert sum(sizes) == 4000 and max(sizes) < 600


def test_handles_edge_case_rules_column_collisions_and_empty_inputs(spark):
    rules = [
        (BLOCK, "A.org", None),
        (ALLOW, "a.org", ""),
        (None, "org", "/x/y/z"),
        (BLOCK, None, ""),
    ]
    pages = create_small_dataframe(
        spark,
        [("http://a.org/x/y/z", 1, 2, 3)],
        "url string, row int, key int, Host int",
    )
    result = apply_url_rules(pages, create_small_dataframe(spark, rules, RULE_SCHEMA))
    assert result.columns == ["url", "row", "key", "host", "path", "rule", "verdict"]
    assert_rows_equal(result.drop("url"), [(1, 2, "a.org", "/x/y/z", "a.org", BLOCK)])
    assert_rows_equal(judged(spark, ["http://a/b"], []), [(0, "a", "/b", None, ALLOW)])
    assert judged(spark, [], CRAWL_RULES).collect() == []
