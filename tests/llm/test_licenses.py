import textwrap

from pyspark.sql import functions as F

from mansard.llm.kernels.licenses import Template
from mansard.llm.license_templates import BASE_PHRASES, TEMPLATES
from mansard.llm.licenses import license_report, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    collect_sorted,
    generate_text,
    read_column,
    create_documents_df,
    write_corpus,
)

LICENSE_TEXTS = {
    template.name: " ".join(template.text.split()) for template in TEMPLATES
}


def collect_license_findings(spark, texts, **options) -> list[list[dict]]:
    return [
        row["findings"]
        for row in collect_sorted(
            scan_licenses(create_documents_df(spark, texts), **options)
        )
    ]


def test_report_finds_all_base_phrase_occurrences(spark, sample_dir, tmp_path):
    texts = [
        *read_column(sample_dir),
        *EDGE_CASE_TEXTS,
        LICENSE_TEXTS["apache-2 notice"],
        "cc by ncx cc by",
    ]
    texts += [
        "cc by cc-BY-nc cc by nc, under the under the MIT\nlicense",
        generate_text(0, 150_000) + " cc by nc",
    ]
    for text, row in zip(
        texts, collect_sorted(license_report(spark, write_corpus(tmp_path, texts)))
    ):
        words = alphanumeric_words(text)
        matches = [
            (start, phrase.label)
            for phrase in BASE_PHRASES
            for phrase_words in [alphanumeric_words(phrase.text)]
            for start, word in enumerate(words)
            if word == phrase_words[0]
            and words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(","))
        assert ("gpl-3" in row["labels"]) == (
            "General Public License, version 3" in (text or "")
        )
        assert row["score"] == (1.0 if row["labels"] else 0.0)


def test_edited_notice_in_comment_matches_as_single_span(spark):
    edited_notice = (
        LICENSE_TEXTS["mit grant"]
        .replace("any person", "all our clients")
        .replace("merge, ", "")
    )
    comment = textwrap.fill(
        edited_notice, 40, initial_indent="# ", subsequent_indent="# "
    )
    ((finding,),) = collect_license_findings(
        spark, [f"{generate_text('head', 30)}\n{comment}\n{generate_text('tail', 30)}"]
    )
    assert (finding["label"], finding["first_word"]) == ("mit", 30)
    assert finding["end_word"] == 30 + len(alphanumeric_words(edited_notice))
    n_template_words = len(alphanumeric_words(LICENSE_TEXTS["mit grant"]))
    assert finding["coverage"] == (n_template_words - 3) / n_template_words


def test_fragments_match_only_in_order_and_within_max_gap(spark):
    words = alphanumeric_words(LICENSE_TEXTS["mit grant"])
    fragments = [" ".join(words[start : start + 32]) for start in (0, 32, 64)]
    small_gap_text, large_gap_text = (
        f" {generate_text('gap', gap_size)} ".join(fragments) for gap_size in (12, 13)
    )
    findings_per_doc = collect_license_findings(
        spark,
        [small_gap_text, large_gap_text, " ".join(reversed(fragments)), fragments[0]],
    )
    assert [len(findings) for findings in findings_per_doc] == [1, 0, 0, 0]


def test_selects_best_matching_template_for_each_occurrence(spark):
    text = " ".join(LICENSE_TEXTS[f"gpl-{version} notice"] for version in (3, 2, 3))
    (findings,) = collect_license_findings(spark, [text])
    assert [(finding["label"], finding["coverage"]) for finding in findings] == [
        ("gpl-3", 1.0),
        ("gpl-2", 1.0),
        ("gpl-3", 1.0),
    ]


def test_handles_custom_templates_ties_conflicting_columns_and_empty_input(spark):
    license_text = generate_text("terms", 20)
    templates = [
        Template("b", "second", license_text),
        Template("a", "first", license_text),
        Template("c", "", ""),
    ]
    docs_df = create_documents_df(spark, [license_text]).withColumns(
        dict.fromkeys(["findings", "_value"], F.lit(7))
    )
    (row,) = collect_sorted(scan_licenses(docs_df, templates=templates))
    assert [finding["label"] for finding in row["findings"]] == ["first"] and row[
        "_value"
    ] == 7
    assert collect_license_findings(spark, [license_text], templates=[]) == [[]]
    assert collect_license_findings(spark, []) == []
