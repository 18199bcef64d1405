import re

from pyspark.sql import functions as F

from mansard.llm.substring_dedup import (
    deduplicated_passages,
    drop_repeated_passages,
    repeated_spans,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    collect_sorted,
    generate_words,
    generate_text,
    read_column,
    replace_random_words,
    shingles,
    create_documents_df,
    create_documents_df_with_ids,
    write_corpus,
)


def find_word_matches(text: str) -> list[re.Match]:
    return list(re.finditer(rb"\S+", text.encode().lower()))


def words_in_duplicate_ngrams(texts: list[str], n: int) -> set[tuple[int, int]]:
    """Return (doc_id, byte offset) for each word in an n-gram seen in an earlier document."""
    first_doc_by_ngram, duplicates = {}, set()
    for doc_id, text in enumerate(texts):
        matches = find_word_matches(text)
        words = [word[0] for word in matches]
        for start in range(len(words) - n + 1):
            if (
                first_doc_by_ngram.setdefault(
                    b" ".join(words[start : start + n]), doc_id
                )
                < doc_id
            ):
                duplicates.update(
                    (doc_id, word.start()) for word in matches[start : start + n]
                )
    return duplicates


def words_in_duplicate_paragraphs(texts: list[str]) -> set[tuple[int, int]]:
    shingles_by_span = {
        (doc_id, *line.span()): shingles(line[0].decode(), 5)
        for doc_id, text in enumerate(texts)
        for line in re.finditer(rb".+", text.encode())
        if len(line[0].split()) >= 50
    }
    duplicate_spans = [
        span
        for span, root in connected_components(shingles_by_span).items()
        if root[0] < span[0]
    ]
    return words_in_spans(texts, duplicate_spans)


def words_in_spans(texts: list[str], spans: list[tuple]) -> set[tuple[int, int]]:
    return {
        (doc_id, word.start())
        for doc_id, start, end in spans
        for word in find_word_matches(texts[doc_id])
        if start <= word.start() < end
    }


def test_repeated_spans_are_within_brute_force_bounds(spark, sample_dir, either_route):
    passage = generate_text("passage", 50, "aéo中")
    paragraph = generate_text("paragraph", 150)
    texts = read_column(sample_dir)[:150]
    texts += [
        f"{generate_text(seed, 70)} {passage} {generate_text(-seed, 30)}"
        for seed in range(1, 70)
    ]
    texts += [
        f"{generate_text(seed, 9)}\n{replace_random_words(paragraph, seed, seed % 5)}"
        for seed in range(30)
    ]
    spans = repeated_spans(create_documents_df(spark, texts)).select(
        "doc_id", "first_byte", "end_byte"
    )
    removed = words_in_spans(texts, spans.collect())
    near_duplicates = words_in_duplicate_paragraphs(texts)

    assert near_duplicates - words_in_duplicate_ngrams(
        texts, 40
    ), "some paragraphs are only similar"
    assert (
        near_duplicates
        <= removed
        <= near_duplicates | words_in_duplicate_ngrams(texts, 40)
    )
    missed = words_in_duplicate_ngrams(texts, 50) - removed
    for doc_id in {doc_id for doc_id, _ in missed}:
        missed_mask = [
            (doc_id, word.start()) in missed
            for word in find_word_matches(texts[doc_id])
        ]
        assert bytes([True] * 21) not in bytes(missed_mask)


def test_deduplicates_across_line_breaks_and_keeps_first_occurrence(spark, tmp_path):
    words = generate_words("passage", 90)
    reflowed = "\n".join(
        " ".join(words[start : start + 7]) for start in range(0, 90, 7)
    ).upper()
    short_passage = " ".join(words[:39])
    self_repeating_text = "\n".join([generate_text("refrain", 60)] * 3)
    texts = [
        f"début {' '.join(words)} fin",
        f"été {reflowed} hiver",
        f"x {short_passage} {generate_text(0, 40)}",
        self_repeating_text,
    ]
    rows = collect_sorted(deduplicated_passages(spark, write_corpus(tmp_path, texts)))

    assert [row["has_repeats"] for row in rows] == [False, True, False, False]
    assert [row["text"] for row in rows if not row["has_repeats"]] == [
        texts[0],
        *texts[2:],
    ]
    deduped = rows[1]["text"]
    assert (
        deduped.startswith("été ")
        and deduped.endswith(" hiver")
        and len(deduped.split()) <= 22
    )
    assert rows[1]["removed_bytes"] == len(texts[1].encode()) - len(deduped.encode())


def test_handles_edge_case_rows_and_column_collisions(spark):
    paragraph = generate_text("shared", 60)
    other = generate_text("other", 60)
    long_text = generate_text("long", 120_000)
    rows = [
        (1, paragraph),
        (2, paragraph),
        (2, paragraph),
        (2, other),
        (None, paragraph),
    ]
    rows += [
        (3, long_text),
        (4, f"head\n{long_text}\ntail"),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    colliding_columns = dict.fromkeys(
        ["version", "_key", "_found", "_value", "removed_spans"], F.lit("mine")
    )
    result = drop_repeated_passages(
        create_documents_df_with_ids(spark, rows).withColumns(colliding_columns)
    )

    assert result.columns == ["doc_id", "text", *colliding_columns]
    expected = [(1, paragraph, None), (2, "", 1), (2, "", 1), (2, other, None)]
    expected += [(None, paragraph, None), (3, long_text, None), (4, "head\n\ntail", 3)]
    expected += [
        (doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=10)
    ]
    first_doc_id = F.get("removed_spans", 0)["first_doc_id"]
    assert_rows_equal(
        result.filter("version = _key").select("doc_id", "text", first_doc_id), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_passages(create_documents_df(spark, [])).collect() == []
