import re
from itertools import count, zip_longest

from pyspark.sql import functions as F

from mansard.llm.fingerprints import (
    fingerprint,
    find_first_edit,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from mansard.sources.literals import create_small_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sha256_hex,
    collect_sorted,
    generate_text,
    read_column,
    create_documents_df,
    create_documents_df_with_ids,
)

LINES = [
    f"{generate_text(seed, 5)}. {generate_text(-seed, 5)}." for seed in range(1, 201)
]


def plain_root(text: str | None) -> str:
    sections, leaf_hashes = [], ""
    for line in (text or "").split("\n"):
        leaf_hashes += (leaf_hash := sha256_hex(f"paragraph:{line}"))
        if leaf_hash[0] in "01" or line in ("", "\r"):
            sections, leaf_hashes = [*sections, leaf_hashes], ""
    return sha256_hex(
        "root:"
        + "".join(
            sha256_hex(f"section:{section}")
            for section in [*sections, leaf_hashes]
            if section
        )
    )


def compare_fingerprints(spark, text_pairs) -> list[dict]:
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(text_pairs)]
    trees_df = create_small_dataframe(
        spark, rows, "doc_id long, old string, new string"
    ).withColumns({name: merkle_tree(F.col(name)) for name in ("old", "new")})
    old, new = F.col("old"), F.col("new")
    return collect_sorted(
        trees_df.withColumns(
            {"near": tree_similarity(old, new), "edit": find_first_edit(old, new)}
        )
    )


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark, sample_dir):
    texts = [
        *read_column(sample_dir)[:200],
        *EDGE_CASE_TEXTS,
        "a\n",
        "a",
        "\na",
        "\n".join(LINES * 100),
    ]
    docs_df = create_documents_df(spark, texts).withColumns(
        dict.fromkeys(["tree", "_value"], F.lit("mine"))
    )
    rows = collect_sorted(fingerprint(docs_df).drop("tree"))
    assert [row["fingerprint"] for row in rows] == list(map(plain_root, texts))
    assert len({row["fingerprint"] for row in rows}) == len(
        {text or "" for text in texts}
    )
    assert {row["_value"] for row in rows} == {"mine"}


def test_insertion_changes_only_one_section(spark):
    edited_lines = [*LINES[:50], "new line", *LINES[50:]]
    (row,) = compare_fingerprints(spark, [("\n".join(LINES), "\n".join(edited_lines))])
    old_digests, new_digests = (
        {section["digest"] for section in row[name]["sections"]}
        for name in ("old", "new")
    )
    assert (
        len(old_digests) > 15
        and len(old_digests - new_digests) == 1
        and 0.97 < row["near"] < 1
    )


def test_similarity_decreases_with_edit_size_and_first_edit_is_located(spark):
    versions = [
        LINES,
        LINES[:-1],
        [*LINES, "", "x"],
        LINES[:120],
        LINES[:31],
        ["other"],
    ]
    versions += [[*LINES[:i], "x", *LINES[i + 1 :]] for i in range(30)]
    versions += [LINES[:i] for i in range(1, 30)]
    rows = compare_fingerprints(
        spark, [("\n".join(LINES), "\n".join(lines)) for lines in versions]
    )
    scores = [row["near"] for row in rows[:6]]
    assert scores[0] == 1 > min(scores[1:3]) > scores[3] > scores[4] > scores[5] == 0
    for lines, row in zip(versions, rows):
        changed_indices = (
            i for i, (old, new) in zip(count(), zip_longest(LINES, lines)) if old != new
        )
        assert row["edit"] == next(changed_indices, None)


def test_edited_paragraph_has_partial_similarity_and_null_equals_empty(spark):
    partial_row, empty_row = compare_fingerprints(
        spark, [("One. Two. Three.", "One. Two. Four."), (None, "")]
    )
    assert 0 < partial_row["near"] < 1 and (empty_row["near"], empty_row["edit"]) == (
        1,
        None,
    )


def test_locates_edits_between_versions(spark):
    edited_lines = [*LINES[:10], "added", *LINES[10:150], "changed", *LINES[151:]]
    old_rows = [
        (1, "\n".join(LINES)),
        (2, "same"),
        (2, "same"),
        (3, "gone"),
        (None, "a\nb"),
    ]
    new_rows = [(1, "\n".join(edited_lines)), (2, "same"), (4, None), (None, "b\na")]
    edits_df = locate_edits(
        *(
            fingerprint(create_documents_df_with_ids(spark, rows))
            for rows in (old_rows, new_rows)
        )
    )
    first_doc_edits = [(1, "added", 10), (1, "added", 151), (1, "removed", 150)]
    assert_rows_equal(edits_df, [*first_doc_edits, (3, "removed", 0), (4, "added", 0)])


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(
    spark, sample_dir, capsys
):
    fingerprint(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    empty_df = fingerprint(create_documents_df(spark, []))
    assert empty_df.collect() == [] == locate_edits(empty_df, empty_df).collect()
