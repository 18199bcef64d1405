"""All credentials in these tests are synthetic and come from a seeded random generator."""

import json
import random
import re
import string

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from mansard.llm.forest import Forest
from mansard.llm.secret_examples import generate_synthetic_findings
from mansard.llm.secret_scan import (
    MASK,
    fit_secret_model,
    list_candidates,
    redact_secrets,
    scan_secrets,
    secret_report,
    starter_model,
)
from mansard.sources.literals import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    read_column,
    create_documents_df,
)

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits


def random_string(alphabet: str, length: int, seed: int = 0) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def model(spark):
    return starter_model(spark)


def test_sql_forest_matches_spark_ml_tree_votes(spark):
    features = F.array(F.col("id") % 7 / 1e5, F.col("id") % 11 - 5.0, F.sin("id"))
    label = (F.col("id") % 7 > 3) != (F.sin("id") > 0.2)
    train_df = spark.range(0, 400, numPartitions=1).withColumns(
        {"features": features, "label": label}
    )
    vote_share = F.expr(
        Forest.fit(train_df, n_trees=3, max_depth=3).share_sql("features")
    )
    vectors_df = train_df.withColumn("share", vote_share).withColumns(
        {
            "features": array_to_vector(F.col("features")),
            "label": F.col("label").cast("double"),
        }
    )
    trees = RandomForestClassifier(numTrees=3, maxDepth=3, seed=0).fit(vectors_df).trees
    votes = zip(
        *(
            [row["prediction"] for row in tree.transform(vectors_df).collect()]
            for tree in trees
        )
    )
    assert [row["share"] for row in vectors_df.collect()] == [
        sum(row_votes) / 3 for row_votes in votes
    ]


def test_model_accuracy_on_held_out_findings(spark, model):
    holdout_df = generate_synthetic_findings(spark, 1000, first=10**6)
    docs = holdout_df.withColumn("text", F.concat("before", "value", "after"))
    rows = (
        scan_secrets(docs, model, path="path").select("is_secret", "secrets").collect()
    )
    assert sum(row["is_secret"] == bool(row["secrets"]) for row in rows) > 0.93 * len(
        rows
    )


def test_redacts_credentials_and_preserves_non_secrets(spark, model):
    body = "\n".join(random_string(ALPHANUMERIC + "+/", 64, seed) for seed in range(20))
    secret_cases = [
        ("é 🌱 see {} here", "AKIA" + random_string(string.ascii_uppercase, 16)),
        ("ghp: {}.", "ghp_" + random_string(ALPHANUMERIC, 36)),
        ('token = "{}"', random_string(HEX, 40)),
        ("then password={} and", random_string(HEX, 18)),
        ("AWS_SECRET_ACCESS_KEY={}\n", random_string(ALPHANUMERIC + "+/", 40)),
        ("postgres://admin:{}@db.example/x", random_string(ALPHANUMERIC, 14)),
        (
            "DATABASE_URL=postgres://admin:{}@db.example/x",
            random_string(ALPHANUMERIC, 14),
        ),
        ('url = "https://api.example/v1?token={}&page=2"', random_string(HEX, 32)),
        (
            'source = "Server=db;Password={};Pooling=true"',
            random_string(ALPHANUMERIC, 16),
        ),
        ("note: password={} and", random_string(HEX, 18)),
        ('env: token="{}"', random_string(HEX, 40)),
        ("the token is {}. Your account is ready", random_string(HEX, 32)),
        ("Authorization: Bearer {}", random_string(ALPHANUMERIC, 32)),
        (
            "key file\n{}\nend",
            f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----",
        ),
    ]
    non_secrets = [
        f"fixed in commit {random_string(HEX, 40)}",
        f'"sha256": "{random_string(HEX, 64)}"',
        f"order {random_string(string.digits, 16)} shipped",
        'api_key = "your_api_key_here"',
        "password: ${DATABASE_PASSWORD}",
        "token = request.session.value",
        'auth_url = "https://login.example:8443/oauth2/token"',
        "new DefaultConnectionManagerFactory()",
        "INTERNATIONALISATION!! Note: something",
        f"password={MASK}",
    ]
    texts = [template.format(value) for template, value in secret_cases] + non_secrets
    rows = collect_sorted(scan_secrets(create_documents_df(spark, texts), model))
    assert [row["redacted"] for row in rows] == [
        *(t.format(MASK) for t, _ in secret_cases),
        *non_secrets,
    ]
    for (template, value), row in zip(secret_cases, rows):
        assert [(s["start"], s["length"]) for s in row["secrets"]] == [
            (template.index("{"), len(value))
        ]


def test_fully_redacts_private_keys_across_formats(spark, model):
    body = [random_string(ALPHANUMERIC + "+/", 64, seed) for seed in range(25)]

    def make_key_block(label: str, *lines: str, sep: str = "\n") -> str:
        return sep.join([f"-----BEGIN {label}-----", *lines, f"-----END {label}-----"])

    encryption_headers = [
        "Proc-Type: 4,ENCRYPTED",
        f"DEK-Info: AES-128-CBC,{random_string(HEX, 32)}",
        "",
    ]
    keys = [
        make_key_block(
            "RSA PRIVATE KEY", *encryption_headers, *body, "AbC=", sep="\r\n"
        ),
        make_key_block(
            "PGP PRIVATE KEY BLOCK", "Version: Tool 2.0", "", *body, "Ab==", "=AbCd"
        ),
        make_key_block("EC PRIVATE KEY", *body[:2]),
        make_key_block("PRIVATE KEY", *body, sep="\\n").replace("/", "\\/"),
        make_key_block("PRIVATE KEY", *body, sep='\\n" +\n    "'),
        make_key_block("OPENSSH PRIVATE KEY", *body, sep="\n> "),
        make_key_block("PRIVATE KEY", *body, f"tOdO{body[0]}"),
        make_key_block("PRIVATE KEY", *body * 400),
        "\n".join(["-----BEGIN PRIVATE KEY-----", *body]),
    ]
    template = 'material = "{}\nand here the prose goes on'
    markers_only = (
        "It runs from: -----BEGIN PRIVATE KEY----- down to -----END PRIVATE KEY-----"
    )
    rows = collect_sorted(
        redact_secrets(
            create_documents_df(spark, [*map(template.format, keys), markers_only]),
            model,
        )
    )
    assert [row["text"] for row in rows] == [
        *[template.format(MASK)] * len(keys),
        markers_only,
    ]


def test_weak_password_detection_depends_on_file_path(spark, model):
    rows = [(0, "config/app.yaml"), (1, "tests/login.py"), (2, None)]
    docs = create_small_dataframe(spark, rows, "doc_id long, file string")
    scanned_df = scan_secrets(
        docs.withColumn("text", F.lit("password: Server42!")), model, path="file"
    )
    assert [len(row["secrets"]) for row in collect_sorted(scanned_df)] == [1, 0, 1]


def test_report_finds_exactly_the_injected_credentials(spark, sample_dir, capsys):
    secret_pattern = re.compile(
        r'AKIA[A-Z0-9]{16}|(?<=password=)[0-9a-f]+|(?<=token = ")[0-9a-f]+'
    )
    report = secret_report(spark, sample_dir)
    actual = [
        [
            (secret["start"], secret["start"] + secret["length"])
            for secret in json.loads(row["secrets"])
        ]
        for row in collect_sorted(report)
    ]
    expected = [
        [match.span() for match in secret_pattern.finditer(text)]
        for text in read_column(sample_dir)
    ]
    assert any(expected) and actual == expected
    report.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_handles_edge_case_texts_many_secrets_and_column_collisions(spark, model):
    secrets_dump = "".join(
        f"secret={random_string(HEX, 32, seed)}\n" for seed in range(3000)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000,
        generate_text("long", 50_000),
        secrets_dump,
    ]
    docs = create_documents_df(spark, texts).withColumns(
        dict.fromkeys(["_pieces", "found", "secrets"], F.lit(1))
    )
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert [row["text"] for row in collect_sorted(redacted_df)] == [
        *texts[:-1],
        f"secret={MASK}\n" * 3000,
    ]
    *clean_rows, dump_row = collect_sorted(scan_secrets(docs, model))
    assert all((row["n_candidates"], row["secrets"]) == (0, []) for row in clean_rows)
    assert [secret["start"] for secret in dump_row["secrets"]] == list(
        range(7, len(secrets_dump), 40)
    )
    assert scan_secrets(create_documents_df(spark, []), model).collect() == []


def test_trains_model_on_custom_labels(spark):
    def create_logs_df(seeds: range):
        names = ["signing key", "hash"]
        return create_documents_df(
            spark,
            [f"{names[seed % 2]}: {random_string(HEX, 24, seed)}" for seed in seeds],
        )

    candidates = list_candidates(create_logs_df(range(60)))
    custom_model = fit_secret_model(
        candidates.withColumn("is_secret", F.col("before").startswith("hash"))
    )
    rows = collect_sorted(scan_secrets(create_logs_df(range(100, 102)), custom_model))
    assert [len(row["secrets"]) for row in rows] == [0, 1]
    with pytest.raises(ValueError, match="no labelled findings"):
        fit_secret_model(
            candidates.withColumn("is_secret", F.lit(None).cast("boolean"))
        )
