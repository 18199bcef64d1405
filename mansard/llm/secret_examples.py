"""Synthetic training data for the secret scanner, for use until a team labels its own findings.

Every value is generated from the row id and mimics the format of either a real credential or a
common false positive.
"""

import string
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mansard.llm.secret_features import (
    CREDENTIAL_WORDS,
    DICTIONARY,
    HARMLESS_WORDS,
    ISSUER_PREFIXES,
    PLACEHOLDER_WORDS,
)

_ALPHANUMERIC = string.ascii_uppercase + string.ascii_lowercase + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_HEX = "0123456789abcdef"

# Templates for values and their preceding context. Names in angle brackets are template variables.
_ISSUED_TOKEN_TEMPLATES = ("<prefix><token>", "<prefix><base32>", "<prefix><lines>")
_RANDOM_TOKEN_TEMPLATES = ("<hex>", "<alphanumeric>", "<base64>", "<uuid>")
_PASSWORD_TEMPLATES = ("<title><flourish>", "<letters><digits>")
_IDENTIFIER_TEMPLATES = (
    "<one>_<two>_<three>",
    "<capitals>_<capitals>",
    "<one>.<two>.<three>",
    "<one><title><title>",
    "<one>/<two>/<three>/<digits>",
    "<one><two>",
)
_PLACEHOLDER_TEMPLATES = (
    "<filler>_<one>_<two>",
    "<prefix><base32><filler>",
    "${<capitals>}",
    "[<one>]",
    "<run>",
)
_PLAIN_VALUE_TEMPLATES = ("<number>", "<shout>", "<letters>")

_CREDENTIAL_CONTEXTS = (
    "<credential><sign>",
    "<two>_<credential><sign>",
    "the <credential> is ",
)
_HARMLESS_CONTEXTS = (
    "<harmless><sign>",
    "<two>_<harmless><sign>",
    "see <harmless> ",
    "note<sign>",
)
_PROSE_CONTEXTS = ("<three> of the ", "")

_PRODUCTION_PATHS = (
    "",
    "web",
    "notes.txt",
    "src/main.py",
    "deploy.sh",
    ".env",
    "config/app.yaml",
)
_SAMPLE_PATHS = (
    "tests/login.py",
    "docs/setup.md",
    "examples/app.yaml",
    "README.md",
    "yarn.lock",
)
_ALL_PATHS = (*_PRODUCTION_PATHS, *_SAMPLE_PATHS)

# Each case is (value templates, preceding contexts, file paths, is_secret label).
_CASES = (
    (_ISSUED_TOKEN_TEMPLATES, _CREDENTIAL_CONTEXTS, _ALL_PATHS, True),
    (_ISSUED_TOKEN_TEMPLATES, _HARMLESS_CONTEXTS, _ALL_PATHS, True),
    (_ISSUED_TOKEN_TEMPLATES, _PROSE_CONTEXTS, _ALL_PATHS, True),
    (_RANDOM_TOKEN_TEMPLATES, _CREDENTIAL_CONTEXTS, _PRODUCTION_PATHS, True),
    (_RANDOM_TOKEN_TEMPLATES, _CREDENTIAL_CONTEXTS, _ALL_PATHS, True),
    (_RANDOM_TOKEN_TEMPLATES, _HARMLESS_CONTEXTS, _ALL_PATHS, False),
    (_RANDOM_TOKEN_TEMPLATES, _PROSE_CONTEXTS, _ALL_PATHS, False),
    (_PASSWORD_TEMPLATES, _CREDENTIAL_CONTEXTS, _PRODUCTION_PATHS, True),
    (_PASSWORD_TEMPLATES, _CREDENTIAL_CONTEXTS, _SAMPLE_PATHS, False),
    (_PASSWORD_TEMPLATES, _HARMLESS_CONTEXTS, _ALL_PATHS, False),
    (_IDENTIFIER_TEMPLATES, _CREDENTIAL_CONTEXTS, _ALL_PATHS, False),
    (_IDENTIFIER_TEMPLATES, _PROSE_CONTEXTS, _ALL_PATHS, False),
    (_PLACEHOLDER_TEMPLATES, _CREDENTIAL_CONTEXTS, _ALL_PATHS, False),
    (_PLACEHOLDER_TEMPLATES, _PROSE_CONTEXTS, _ALL_PATHS, False),
    (_PLAIN_VALUE_TEMPLATES, _HARMLESS_CONTEXTS, _ALL_PATHS, False),
    (_PLAIN_VALUE_TEMPLATES, _PROSE_CONTEXTS, _ALL_PATHS, False),
)

_SECRET_SUFFIXES = ("", '"', '",', " and", "\n")
_NON_SECRET_SUFFIXES = (*_SECRET_SUFFIXES, "(", '" # example')


def _random_int(salt: str, low: int, high: int | Column) -> Column:
    """Hash the row id to an integer in ``[low, high]``. Each salt gives an independent draw."""
    return (F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(high - low + 1)) + low).cast(
        "int"
    )


def _string_array(options: Sequence[str]) -> Column:
    return F.split(F.lit("\t".join(options)), "\t")


def _random_choice(salt: str, options: Column) -> Column:
    return F.element_at(options, _random_int(salt, 1, F.array_size(options)))


def _random_string(alphabet: str, min_length: int, max_length: int) -> Column:
    noise = F.left("noise", _random_int("length", min_length, max_length))
    return F.translate(noise, _BASE64, "".join(islice(cycle(alphabet), len(_BASE64))))


def _build_template_values() -> dict[str, Column]:
    words = _string_array(DICTIONARY)
    return {
        **{name: _random_choice(name, words) for name in ("one", "two", "three")},
        "title": F.initcap(_random_choice("title", words)),
        "capitals": F.upper(_random_choice("capitals", words)),
        "prefix": _random_choice("prefix", _string_array(ISSUER_PREFIXES)),
        "filler": _random_choice("filler", _string_array(PLACEHOLDER_WORDS)),
        "credential": _random_choice("name", _string_array(CREDENTIAL_WORDS)),
        "harmless": _random_choice("name", _string_array(HARMLESS_WORDS)),
        "sign": _random_choice(
            "sign", _string_array(("=", '="', " = ", ' = "', " = '", ": ", '": "'))
        ),
        "run": F.repeat(
            _random_choice("run", _string_array("x*0")), _random_int("length", 6, 32)
        ),
        "token": _random_string(_ALPHANUMERIC, 20, 60),
        "alphanumeric": _random_string(_ALPHANUMERIC, 8, 48),
        "base32": _random_string(string.ascii_uppercase + "234567", 16, 32),
        "base64": _random_string(_BASE64, 16, 64),
        "lines": F.repeat(_random_string(_BASE64, 64, 64), _random_int("lines", 2, 30)),
        "hex": _random_string(_HEX, 12, 64),
        "uuid": F.regexp_replace(
            _random_string(_HEX, 32, 32), "^(.{8})(....)(....)(....)", "$1-$2-$3-$4-"
        ),
        "flourish": _random_string(string.digits + "!#*", 2, 6),
        "letters": _random_string(string.ascii_lowercase, 5, 12),
        "shout": _random_string(string.ascii_uppercase, 16, 32),
        "digits": _random_string(string.digits, 1, 4),
        "number": _random_string(string.digits, 6, 24),
    }


def _fill_template(template: Column, variable_names: Sequence[str]) -> Column:
    """Substitute each template variable with its value from the ``ingredients`` array column."""

    def substitute(part: Column) -> Column:
        position = F.array_position(_string_array(variable_names), part).cast("int")
        return F.coalesce(F.get("ingredients", position - 1), part)

    return F.array_join(F.transform(F.split(template, "[<>]"), substitute), "")


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 4000, first: int = 0
) -> DataFrame:
    """Generate findings with ``path``, ``before``, ``value``, ``after`` and ``is_secret`` columns.

    The output is deterministic. Change the starting row id, ``first``, to generate held-out data.
    """
    value_templates, contexts, paths, labels = zip(*_CASES)
    suffixes = [
        _SECRET_SUFFIXES if is_secret else _NON_SECRET_SUFFIXES for is_secret in labels
    ]
    template_values = _build_template_values()

    def generate_column(
        name: str, templates_by_case: Sequence[Sequence[str]]
    ) -> Column:
        options = F.element_at(
            F.array(*map(_string_array, templates_by_case)), F.col("case")
        )
        return _fill_template(
            _random_choice(name, options), list(template_values)
        ).alias(name)

    return (
        spark.range(first, first + n_findings, numPartitions=1)
        .withColumn("noise", F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 512))))
        .withColumn("case", _random_int("case", 1, len(_CASES)))
        .withColumn("ingredients", F.array(*template_values.values()))
        .select(
            generate_column("path", paths),
            generate_column("before", contexts),
            generate_column("value", value_templates),
            generate_column("after", suffixes),
            F.element_at(F.lit(list(labels)), F.col("case")).alias("is_secret"),
        )
    )
