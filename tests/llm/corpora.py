"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

import random
import re
import string
from collections.abc import Callable, Iterable, Mapping, Sequence
from hashlib import sha256
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from mansard.sources.literals import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "é",
    "a\0b",
    "İ ẞ ΟΔΟΣ",
    "🌱 中文\r\n",
    "same",
    "same",
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(
    seed: object, n_words: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def generate_text(
    seed: object, n_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(generate_words(seed, n_words, alphabet))


def replace_random_words(text: str, seed: object, n_changes: int) -> str:
    """Replace ``n_changes`` randomly chosen words in the text with newly generated ones."""
    words = text.split(" ")
    positions = random.Random(str(seed)).sample(range(len(words)), n_changes)
    for position, word in zip(positions, generate_words(("new", seed), n_changes)):
        words[position] = word
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df_with_ids(spark, list(enumerate(texts)))


def create_documents_df_with_ids(
    spark: SparkSession, rows: Sequence[tuple]
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def collect_sorted(df: DataFrame, column: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[column] is None, row[column])
    )


def write_corpus(
    data_dir: Path, texts: Sequence[str | None], items: Sequence[str] = ()
) -> str:
    """Write documents and benchmark items with IDs starting at 0, and return the directory."""
    documents = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["en"] * len(texts), pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array([len(text or "") for text in texts], pa.int64()),
    }
    item_ids = pa.array(range(len(items)), pa.int64())
    item_texts = pa.array(items, pa.string())
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": item_ids, "text": item_texts}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def read_column(data_dir: str, table: str = "documents", column: str = "text") -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def word_ngrams(words: Sequence[str], n: int) -> list[tuple]:
    """Return all word n-grams; a non-empty input with fewer than ``n`` words yields one tuple."""
    n = min(n, len(words))
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1) if words]


def shingles(text: str | None, size: int) -> set[tuple]:
    return set(word_ngrams(re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text)), size))


def similar(one: set, other: set) -> bool:
    return bool(one) and 100 * len(one & other) >= 80 * len(one | other)


def connected_components(
    values: Mapping, has_edge: Callable[[object, object], bool] = similar
) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    labels = {key: key for key in values}
    for left, right in combinations(values, 2):
        if labels[left] != labels[right] and has_edge(values[left], values[right]):
            min_label, max_label = sorted([labels[left], labels[right]])
            labels = {
                key: min_label if label == max_label else label
                for key, label in labels.items()
            }
    return labels
