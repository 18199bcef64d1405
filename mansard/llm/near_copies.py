"""Build verified near-duplicate clusters from LSH signatures without materializing pairs.

1. Texts with identical shingle sets are deduplicated to one representative.
2. Texts that share an LSH *bucket* are candidates. Boilerplate creates hot buckets. These, and all
   other buckets of their texts, are replaced by buckets keyed on their members' rarest shingles
   (prefix filtering), which loses no similar pairs.
3. Overlapping buckets are co-located in one candidate group (the ``room`` column), so that each
   text is shuffled about once.
4. A task compares the full shingle sets of a group's candidates and returns a union-find forest.
   Large groups are hash-partitioned into *blocks*, with a few *hub* texts replicated to every
   block. Only *unmatched* texts, those not linked to the dominant hub, are then compared across
   blocks.
5. The forests are merged into connected components.

Every step is materialized to shared storage, and no task holds more than two blocks at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mansard.functions.numbers import is_not_true
from mansard.llm.batches import make_kernel_udf
from mansard.llm.kernels.linking import (
    ShinglePrefixFilter,
    TileMember,
    link_tiles,
    recurring_shingles,
)
from mansard.operators.graph import connected_components
from mansard.operators.skew import lookup_join
from mansard.session import Setting, get_parallelism
from mansard.sources.scratch import (
    materialize,
    get_write_metrics,
    release,
    materialize_scoped,
)

SIGNATURE_SCHEMA = (
    "n_shingles long, digest_high long, digest_low long, buckets array<long>"
)

# A bucket with more texts than this is treated as hot.
MAX_BUCKET_TEXTS = Setting("spark.mansard.llm.maxBucketTexts", 64)

# Target texts per block. Blocks hold fewer if their total shingles would exceed _BLOCK_SHINGLES.
BLOCK_TEXTS = Setting("spark.mansard.llm.blockTexts", 96)
_BLOCK_SHINGLES = 400_000

# Maximum number of shingles ranked by frequency. The ranking does not affect the result.
_MAX_COMMON_SHINGLES = 1_000_000

# Number of random hubs per large group, in addition to its most central text.
_RANDOM_HUBS = 3

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_MEMBER_COLUMNS = ["bucket", "size", "node", "n_shingles"]
_TILE_KEYS = ["room", "first_block", "second_block"]

TextLookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their word shingles is at least ``threshold``.

    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than ``shingle_words``
    forms a single shingle. LSH bands are tuned for a false negative rate of at most ``max_miss``
    at the threshold; the rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_miss: float = 1e-5

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold above 0 and at most 1"
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold are included."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def with_components(
    signatures: DataFrame, texts_of: TextLookup, similarity: Similarity
) -> DataFrame:
    """Add ``component``: the smallest ``node`` in each row's connected component.

    ``signatures`` is a materialized table with an integer ``node`` and the ``SIGNATURE_SCHEMA``
    columns. ``texts_of`` takes distinct nodes and returns their ``node`` and ``text``. Rows with
    no shingles or a null node are never linked.
    """
    is_eligible = (F.col("n_shingles") > 0) & F.col("node").isNotNull()
    components = materialize_scoped(
        signatures.sparkSession,
        _compute_components,
        signatures.filter(is_eligible),
        texts_of,
        similarity,
    )
    joined = lookup_join(
        signatures.drop("buckets", *_DIGEST_COLUMNS),
        components,
        ["node"],
        "left",
        store=False,
    )
    return joined.withColumn("component", F.coalesce("component", "node"))


def _compute_components(
    signatures: DataFrame, texts_of: TextLookup, similarity: Similarity
) -> DataFrame:
    duplicate_digests = (
        signatures.groupBy(*_DIGEST_COLUMNS)
        .agg(F.min("node").alias("original"), F.max("node").alias("last_copy"))
        .filter("original < last_copy")
        .drop("last_copy")
    )
    joined = lookup_join(
        signatures, duplicate_digests, _DIGEST_COLUMNS, "left", store=False
    )
    is_duplicate = F.col("node") > F.col("original")
    edges = _build_similarity_edges(
        _find_candidates(
            joined.filter(is_not_true(is_duplicate)), texts_of, similarity
        ),
        similarity,
    )
    return connected_components(
        edges.union(joined.filter(is_duplicate).select("node", "original"))
    )


def _find_candidates(
    deduplicated: DataFrame, texts_of: TextLookup, similarity: Similarity
) -> DataFrame:
    """Assign texts that share a bucket to candidate groups, reading the corpus only once."""
    exploded = deduplicated.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    members = materialize(
        _filter_shared_buckets(exploded).select(*_MEMBER_COLUMNS),
        crowded=_is_hot_bucket(exploded),
    )
    texts = texts_of(members.select("node").distinct())
    texts = materialize(texts.select("node", F.col("text").cast("binary")).distinct())
    if get_write_metrics(members).counts["crowded"]:
        members = _rebucket_hot_texts(members, texts, similarity)
    return _partition_candidates(members, texts)


def _filter_shared_buckets(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep buckets with multiple members, adding their ``size`` and any extra aggregates."""
    buckets = members.groupBy("bucket").agg(F.count("*").alias("size"), *extra_aggs)
    return lookup_join(members, buckets.filter("size > 1"), ["bucket"], store=False)


def _is_hot_bucket(df: DataFrame) -> Column:
    return F.col("size") > MAX_BUCKET_TEXTS.of(df.sparkSession)


def _rebucket_hot_texts(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Replace hot buckets, and any that overlap them, with buckets keyed on the rarest shingles."""

    def semi_join(left: DataFrame, key: str, right: DataFrame) -> DataFrame:
        return lookup_join(left, right.select(key).distinct(), [key], "left_semi")

    hot_members = members.filter(_is_hot_bucket(members))
    affected_buckets = materialize(
        semi_join(members, "node", hot_members).select("bucket").distinct()
    )
    affected_texts = semi_join(
        texts, "node", lookup_join(members, affected_buckets, ["bucket"], "left_semi")
    )
    prefix_members = _filter_shared_buckets(
        _select_rare_shingles(affected_texts, similarity),
        F.min("n_shingles").alias("least_shingles"),
        F.sum("n_shingles").alias("all_shingles"),
    )
    # Length filter: drop a text from a bucket if the others are all too long or too short combined.
    min_match_size = F.floor(F.col("n_shingles") * similarity.threshold)
    filtered_members = prefix_members.filter(
        (F.col("least_shingles") <= F.col("max_partner"))
        & (F.col("all_shingles") - F.col("n_shingles") >= min_match_size)
    ).select(*_MEMBER_COLUMNS)
    return lookup_join(members, affected_buckets, ["bucket"], "left_anti").unionByName(
        filtered_members
    )


def _select_rare_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    count_shingles = partial(recurring_shingles, shingle_words=similarity.shingle_words)
    counts = materialize(
        texts.mapInArrow(count_shingles, "shingle long, n_texts long")
        .groupBy("shingle")
        .agg(F.sum("n_texts").alias("n_texts"))
    )
    (total,) = counts.agg(F.sum("n_texts")).first()
    common = counts.filter(
        F.col("n_texts") > (total or 0) // _MAX_COMMON_SHINGLES
    ).toArrow()
    ranking = common.sort_by([("n_texts", "ascending"), ("shingle", "ascending")])[
        "shingle"
    ]
    prefix_udf = make_kernel_udf(
        texts.sparkSession,
        ShinglePrefixFilter(
            ranking.to_numpy(), similarity.shingle_words, similarity.exact_threshold
        ),
        "array<struct<bucket long, n_shingles long, max_partner long>>",
    )
    return materialize(
        texts.withColumn("rare", prefix_udf("text")).select("node", F.inline("rare"))
    )


def _count_blocks(df: DataFrame) -> Column:
    """Return an aggregate expression for the number of blocks to split a group into."""
    blocks_by_count = F.count("*") / BLOCK_TEXTS.of(df.sparkSession)
    return F.ceil(F.greatest(blocks_by_count, F.sum("n_shingles") / _BLOCK_SHINGLES))


def _assign_block(n_blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks))


def _partition_candidates(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``text`` and ``buckets`` per ``room`` and ``node``, plus ``hubs`` for large groups.

    Each bucket is assigned to a single group, keyed by the mode of its members' largest buckets.
    Hot buckets are grouped separately, so that a chance collision does not pull a text into a hot
    group.
    """
    node_window = Window.partitionBy("node", _is_hot_bucket(members))
    largest_bucket = F.max(F.struct("size", "bucket")).over(node_window)["bucket"]
    members = materialize(members.withColumn("largest", largest_bucket))
    groups = members.groupBy("bucket").agg(
        F.mode("largest", deterministic=True).alias("room")
    )
    candidates = materialize(
        lookup_join(members, groups, ["bucket"])
        .groupBy("room", "node")
        .agg(
            F.collect_set("bucket").alias("buckets"),
            F.sum("size").alias("centrality"),
            F.max("n_shingles").alias("n_shingles"),
        )
    )
    release(members)
    hashes = [F.xxhash64("node", F.lit(seed)) for seed in range(_RANDOM_HUBS)]
    hubs = F.array(
        *[F.max(F.struct(rank, "node"))["node"] for rank in ["centrality", *hashes]]
    )
    large_groups = (
        candidates.groupBy("room")
        .agg(_count_blocks(candidates).alias("n_blocks"), hubs.alias("hubs"))
        .filter("n_blocks > 1")
    )
    return (
        lookup_join(candidates, large_groups, ["room"], "left")
        .fillna({"n_blocks": 1})
        .withColumn("hubs", F.coalesce("hubs", F.array()))
        .join(texts.hint("merge"), "node")
    )


def _build_similarity_edges(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges ``a``-``b`` with the same connected components as all similar candidate pairs."""
    is_hub = F.array_contains("hubs", F.col("node"))
    hub_blocks = F.when(is_hub, F.sequence(F.lit(0), F.col("n_blocks") - 1))
    block = F.explode(hub_blocks.otherwise(F.array(_assign_block("n_blocks"))))
    diagonal_tiles = candidates.withColumn("block", block).withColumns(
        {
            "first_block": F.col("block"),
            "second_block": F.col("block"),
            "joined_to": F.col("node"),
        }
    )
    forests = materialize(
        _linked(diagonal_tiles, similarity), with_hubs=F.array_size("hubs") > 0
    )
    if get_write_metrics(forests).counts["with_hubs"]:
        forests = forests.union(
            _linked(
                _build_unmatched_tiles(candidates, _find_dominant_hubs(forests)),
                similarity,
            )
        )
    return forests.selectExpr("node AS a", "root AS b")


def _find_dominant_hubs(forests: DataFrame) -> DataFrame:
    """Return the most linked ``hub`` of each large group, with one row per linked ``node``."""
    hub_links = forests.select("room", "node", F.explode("hubs").alias("hub"))
    dominant_hub = F.mode("hub", deterministic=True).alias("hub")
    return lookup_join(
        hub_links, hub_links.groupBy("room").agg(dominant_hub), ["room", "hub"]
    ).distinct()


def _build_unmatched_tiles(candidates: DataFrame, hub_links: DataFrame) -> DataFrame:
    """Partition unmatched texts into blocks and pair each with every block in the same group."""
    candidates = materialize(
        lookup_join(
            candidates.filter("n_blocks > 1"), hub_links, ["room", "node"], "left"
        )
    )
    is_unmatched = F.col("hub").isNull()
    n_unmatched_blocks = F.col("n_stray_blocks")
    groups = (
        candidates.filter(is_unmatched)
        .groupBy("room")
        .agg(_count_blocks(candidates).alias("n_stray_blocks"))
    )
    block = F.when(is_unmatched, _assign_block("n_stray_blocks"))
    n_partners = n_unmatched_blocks + F.when(is_unmatched, F.col("n_blocks")).otherwise(
        0
    )
    return (
        lookup_join(candidates, groups, ["room"])
        .withColumn(
            "block", block.otherwise(n_unmatched_blocks + _assign_block("n_blocks"))
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumns(
            {
                "first_block": F.least("block", "partner"),
                "second_block": F.greatest("block", "partner"),
                "joined_to": F.coalesce("hub", "node"),
            }
        )
    )


def _linked(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Link similar texts per tile, most central first so the first comparison tends to match."""
    link_fn = partial(
        link_tiles,
        shingle_words=similarity.shingle_words,
        threshold=similarity.exact_threshold,
    )
    return (
        tiles.repartition(get_parallelism(tiles.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, F.desc("centrality"), "node")
        .select(*TileMember._fields)
        .mapInArrow(link_fn, "room long, node long, root long, hubs array<long>")
    )
