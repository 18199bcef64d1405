"""Match URLs against an allow/block rule table of any size with a single sort-merge range join.

Hosts are keyed by their reversed labels, so ``www.example.com`` becomes ``com.example.www.``. A
host and all its subdomains then form one key interval, and these intervals nest. URLs and rules are
range-partitioned with the same bounds and sorted. A single sweep over each partition maintains a
stack of the rules whose intervals contain the current key.

Each rule is replicated to every partition its interval overlaps. Keys are salted to spread skewed
hosts across partitions, and a task only holds the rules for one chain of nested hosts at a time.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.llm import corpus
from mansard.llm.batches import text_of, with_derived_columns
from mansard.llm.kernels.url_sweep import sweep
from mansard.llm.ranges import compute_range_bounds, find_range_index
from mansard.session import get_parallelism
from mansard.sources.literals import create_small_dataframe

ALLOW, BLOCK = "allow", "block"

RULE_SCHEMA = "verdict string, host string, path string"

# Rules applied by the crawl report.
CRAWL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RESULT_COLUMNS = ("host", "path", "rule", "verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``.

    ``rules`` must follow ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path; a null path matches any path. The rule with the longest combined
    host and path takes precedence. Ties go to the longer host, then to the blocking rule. Rules
    with no host or an unknown verdict are ignored. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    Every row is returned, including duplicates, and empty input returns no rows. URLs may be of any
    length. Existing columns with an output name are overwritten. All other columns go through the
    shuffle, so pass only those you need.
    """
    host, path = (
        F.regexp_extract(text_of(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    urls = pages.select(
        F.struct("*").alias("row"),
        _lower_ascii(F.coalesce(host, F.lit(""))).alias("host"),
        F.coalesce(path, F.lit("")).alias("path"),
    ).withColumn("key", _key())
    salted_key = F.concat(
        "key", F.lit("\0"), F.hex(F.xxhash64("path", F.spark_partition_id()))
    )
    bounds = compute_range_bounds(urls, salted_key, get_parallelism(pages.sparkSession))
    urls = with_derived_columns(
        urls, salted_key, lambda key: {"range": find_range_index(key, bounds)}
    )

    schema = urls.selectExpr(
        "row", *[f"string(NULL) AS {name}" for name in _RESULT_COLUMNS]
    ).schema
    classified = (
        urls.unionByName(_partition_rules(rules, bounds), allowMissingColumns=True)
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("key", F.col("verdict").asc_nulls_last())
        .mapInArrow(sweep, schema.toNullable())
        .fillna({"verdict": default})
    )
    passthrough_cols = [
        name for name in pages.columns if name.lower() not in _RESULT_COLUMNS
    ]
    return classified.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], *_RESULT_COLUMNS
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _key(suffix: str = ".") -> Column:
    """Reverse the labels of ``host`` and append ``suffix``; ``/`` sorts after all subdomains."""
    return F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit(suffix))


def _partition_rules(rules: DataFrame, bounds: list[str]) -> DataFrame:
    range_ids = F.sequence(
        find_range_index(F.col("key"), bounds), find_range_index(_key("/"), bounds)
    )
    return (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _lower_ascii(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("key", _key())
        .withColumn("range", F.explode(range_ids))
    )


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matching URL rule and verdict for each crawled page."""
    pages = corpus.read_pages(spark, data_dir).select("page_id", "url")
    return apply_url_rules(
        pages, create_small_dataframe(spark, CRAWL_RULES, RULE_SCHEMA)
    ).drop("url")
