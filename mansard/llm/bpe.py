"""Byte-pair encoding and decoding that matches the output of the ``tokenizers`` library.

Encoding is speculative: greedy longest match proposes tokens for all new words in a batch, a
vectorized check validates every adjacent pair, and only words with an invalid pair fall back to
iterative merging. No shuffle is required.
"""

import json
import os
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.functions.cells import quoted
from mansard.llm import corpus
from mansard.llm.batches import make_kernel_udf, text_of, with_struct_fields
from mansard.llm.kernels.tokens import Decoder, Encoder, there_and_back

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


class Vocabulary:
    """A byte-level BPE model loaded from a ``tokenizer.json`` file. Executors do not need the file.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable, if set.
    """

    def __init__(self, path: str | Path):
        resolved_path = Path(os.environ.get("TOKENIZER_DIR", ""), path)
        self._definition = json.loads(resolved_path.read_text(encoding="utf-8"))

    @cached_property
    def encoder(self) -> Encoder:
        """The kernel that encodes text to token ids."""
        return Encoder(self._definition)

    @cached_property
    def decoder(self) -> Decoder:
        """The kernel that decodes token ids to text."""
        return Decoder(self._definition)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each text, without truncation, padding or added special tokens.

    A special token that appears literally in the text maps to its own id. Null or empty text
    produces no tokens. Rows are encoded independently, so duplicates get identical results; merges
    of equal rank are applied leftmost first. Empty input produces empty output, and ``output_col``
    is overwritten if it exists.
    """
    encode_udf = make_kernel_udf(docs.sparkSession, vocabulary.encoder, "array<int>")
    return docs.withColumn(output_col, encode_udf(text_of(text_col)))


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the text decoded from ``ids_col``, including special tokens.

    If the tokenizer file defines a byte-level decoder, the result is the original text. Without a
    decoder, it is the raw token strings joined by spaces. Null and unknown ids are skipped, and a
    null or empty array decodes to an empty string. ``output_col`` is overwritten if it exists.
    """
    decode_udf = make_kernel_udf(docs.sparkSession, vocabulary.decoder, "string")
    return docs.withColumn(output_col, decode_udf(F.col(quoted(ids_col))))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and ``decoded`` in a single UDF.

    Equivalent to :func:`encode` followed by :func:`decode`, with half as many Python workers.
    """
    kernel = partial(there_and_back, vocabulary.encoder, vocabulary.decoder)
    round_trip_udf = make_kernel_udf(
        docs.sparkSession, kernel, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(docs, round_trip_udf(text_of(text_col)))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_BPE
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token ids and decoded text."""
    return encode_and_decode(
        corpus.read_documents(spark, data_dir), Vocabulary(tokenizer)
    ).select(
        "doc_id",
        F.array_size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
