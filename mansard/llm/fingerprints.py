"""Merkle tree document fingerprints, using only built-in Spark functions.

The leaves are the SHA-256 digests of a text's paragraphs (lines). Paragraphs are grouped into
sections, and the section digests are hashed into the root. Equal roots mean equal texts; when roots
differ, only the differing sections need to be compared to locate the edit.

Sections use content-defined chunking: a section ends at a blank line or at a paragraph whose digest
is below a threshold (one in eight). An insertion therefore changes only the section containing it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.functions.cells import quoted
from mansard.llm.batches import text_of, with_derived_columns
from mansard.llm.spans import let

_SENTENCE_END = r"[.!?。！？\n]\s*"

# One in eight hex digests sorts below this value.
_SECTION_BOUNDARY_THRESHOLD = "2"


def _hash_node(level: str, content: Column) -> Column:
    """Hash a node with its level as a prefix, so text cannot collide with a list of digests."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_sections(leaves: Column) -> Column:
    blank_digests = [_hash_node("paragraph", F.lit(line)) for line in ("", "\r")]

    def get_section_end(leaf: Column, index: Column) -> Column:
        is_last = index + 1 == F.array_size(leaves)
        return F.when(
            (leaf < _SECTION_BOUNDARY_THRESHOLD) | leaf.isin(blank_digests) | is_last,
            index + 1,
        )

    def split_sections(end_offsets: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(end_offsets, index - 1), F.lit(0))
            joined_digests = F.array_join(F.slice(leaves, start + 1, end - start), "")
            return F.struct(
                _hash_node("section", joined_digests).alias("digest"),
                start.alias("start"),
                end.alias("end"),
            )

        return F.transform(end_offsets, build_section)

    return let(F.array_compact(F.transform(leaves, get_section_end)), split_sections)


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text, with its ``root``, ``sections`` and ``paragraphs``.

    Each section has a ``digest`` and covers the zero-based paragraph range ``[start, end)``.
    ``sentences`` holds a short hash of each sentence, so :func:`tree_similarity` can account for
    partially changed paragraphs. Null text is treated as an empty string, which has one empty
    paragraph.
    """
    text = F.coalesce(text, F.lit(""))
    sentences = F.filter(F.split(text, _SENTENCE_END), lambda sentence: sentence != "")

    def build_tree(leaves: Column, sections: Column) -> Column:
        return F.struct(
            _hash_node("root", F.array_join(sections["digest"], "")).alias("root"),
            sections.alias("sections"),
            leaves.alias("paragraphs"),
            F.transform(sentences, lambda sentence: F.xxhash64(sentence)).alias(
                "sentences"
            ),
        )

    return let(
        F.transform(
            F.split(text, "\n"), lambda paragraph: _hash_node("paragraph", paragraph)
        ),
        lambda leaves: let(
            _build_sections(leaves), lambda sections: build_tree(leaves, sections)
        ),
    )


def fingerprint(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add each text's :func:`merkle_tree` as ``tree``, and its root as ``fingerprint``.

    Text is neither normalized nor truncated, so fingerprints match exactly when the texts are
    equal; null is treated as empty. All rows are returned, including duplicates, and empty input
    produces empty output. Output columns overwrite input columns of the same name.
    """
    return with_derived_columns(
        docs,
        merkle_tree(text_of(text_col)),
        lambda tree: {"fingerprint": tree["root"], "tree": tree},
    )


def tree_similarity(left_tree: Column, right_tree: Column) -> Column:
    """Compute the Jaccard similarity of two trees' nodes. Only equal texts score 1."""

    def get_levels(tree: Column) -> list[Column]:
        return [
            F.array(tree["root"]),
            tree["sections"]["digest"],
            tree["paragraphs"],
            tree["sentences"],
        ]

    level_pairs = list(zip(get_levels(left_tree), get_levels(right_tree)))
    intersection_size = sum(
        F.array_size(F.array_intersect(*pair)) for pair in level_pairs
    )
    return intersection_size / sum(
        F.array_size(F.array_union(*pair)) for pair in level_pairs
    )


def find_first_edit(left_tree: Column, right_tree: Column) -> Column:
    """Return the zero-based index of the first differing paragraph, or null for equal trees."""

    def find_first_mismatch(left_digests: Column, right_digests: Column) -> Column:
        matches = F.zip_with(
            left_digests, right_digests, lambda left, right: left.eqNullSafe(right)
        )
        return (F.array_position(matches, False) - 1).cast("int")

    def find_edit_in_section(section_index: Column) -> Column:
        start = F.coalesce(
            F.get(left_tree["sections"], section_index - 1)["end"], F.lit(0)
        )

        def get_section_leaves(tree: Column) -> Column:
            end = F.coalesce(F.get(tree["sections"], section_index)["end"], start)
            return F.slice(tree["paragraphs"], start + 1, end - start)

        return start + find_first_mismatch(
            get_section_leaves(left_tree), get_section_leaves(right_tree)
        )

    section_index = find_first_mismatch(
        left_tree["sections"]["digest"], right_tree["sections"]["digest"]
    )
    return F.when(
        left_tree["root"] != right_tree["root"],
        let(section_index, find_edit_in_section),
    )


def locate_edits(
    old_df: DataFrame, new_df: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Diff two versions of a corpus by paragraph. Both must have a ``tree`` column.

    Returns ``doc_id``, the ``change`` (``removed`` or ``added``) and the ``paragraph`` index in the
    version that contains it. At each level, an anti join drops the nodes present in both versions
    of a document and only the rest are expanded, so moved or repeated paragraphs do not count as
    edits. Rows with the same id, including null, are treated as one document.
    """

    def find_unmatched(nodes_df: DataFrame) -> DataFrame:
        other_df = nodes_df.selectExpr(
            "doc_id AS id", "digest AS seen", "change AS side"
        )
        join_condition = F.expr("doc_id <=> id AND digest = seen AND change <> side")
        return nodes_df.join(other_df.distinct(), join_condition, "left_anti")

    def select_roots(df: DataFrame, change_type: str) -> DataFrame:
        return df.selectExpr(
            f"{quoted(id_col)} AS doc_id",
            f"'{change_type}' AS change",
            "tree.root AS digest",
            "tree",
        )

    sections_df = find_unmatched(
        select_roots(old_df, "removed").union(select_roots(new_df, "added"))
    ).selectExpr(
        "doc_id",
        "change",
        """inline(transform(tree.sections, section -> struct(
            section.digest AS digest,
            section.start AS start,
            slice(tree.paragraphs, section.start + 1, section.end - section.start) AS leaves
        )))""",
    )
    paragraphs_df = find_unmatched(sections_df).selectExpr(
        "doc_id", "change", "start", "posexplode(leaves) AS (place, digest)"
    )
    edits_df = find_unmatched(paragraphs_df).selectExpr(
        "doc_id", "change", "start + place AS paragraph"
    )
    return edits_df.distinct()
