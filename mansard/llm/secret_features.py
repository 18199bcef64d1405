"""Regex patterns for detecting candidate credentials, and the features used to classify them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mansard.llm.spans import let

# Keywords that indicate a credential, a harmless random value, or a placeholder.
CREDENTIAL_WORDS = (
    "auth bearer credential key pass passwd password pwd secret token".split()
)
HARMLESS_WORDS = (
    "checksum commit digest etag hash id integrity md5 revision sha uuid version"
).split()
PLACEHOLDER_WORDS = (
    "changeme dummy example fake placeholder redacted sample todo xxxx your".split()
)

# Longer random values, such as private keys, too often contain a placeholder word by chance.
_MAX_PLACEHOLDER_CHARS = 128

_KEY_LABEL = r"[A-Z0-9 ]{0,32}PRIVATE KEY(?: BLOCK)?-----"
_KEY_HEADER = r"(?:Charset|Comment|DEK-Info|Hash|Proc-Type|Version): [^\r\n\\]{0,200}+"

# Separators between the lines of a key, including in string literals, comments and quoted emails.
_KEY_BREAK = r"""(?:\\[nr]|[\s\\"',+>#*/])*+"""

# Only long base64 runs count as key lines, so a truncated key's match stops where prose resumes.
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:{_KEY_BREAK}{_KEY_HEADER})*+"
    rf"(?:{_KEY_BREAK}(?:[A-Za-z0-9+/=]|\\/){{20,}}+)++"
    rf"(?:(?:{_KEY_BREAK}[A-Za-z0-9+/=]++)*+{_KEY_BREAK}-----END {_KEY_LABEL})?"
)

# For a URL or a value with a nested credential assignment, match its parts rather than the whole.
_NESTING = rf"(?:://|(?i:{'|'.join(CREDENTIAL_WORDS)})\w{{0,8}}[=:][^=\s])"
_QUOTED = r"""[^\s"']"""
_BARE = r"""[^\s"',;&@<>()]"""
_QUOTED_VALUE = rf"""(?<=[=:>][ \t]{{0,2}}["'])(?!-----|{_QUOTED}{{0,200}}?{_NESTING}){_QUOTED}{{6,}}+"""
_BARE_VALUE = rf"(?<=[=:][ \t]{{0,2}})(?![/=:]|-----|{_BARE}{{0,200}}?{_NESTING}){_BARE}{{6,}}(?<!\.)"
_RANDOM_LOOKING_TOKEN = (
    r"(?<![_+/-])(?=[\w+/-]{16})(?![A-Z]?[a-z_+/-]*+(?!\w))"
    r"""[\w+/-]++(?:\.[\w-]{10,}+){0,2}(?:={1,2}(?![\w"'=]))?"""
)

# Matches a private key, a value after `=` or `:`, or a long token containing a digit or a
# non-initial uppercase letter.
CANDIDATE_PATTERN = f"(?<![A-Za-z0-9])(?:{_PRIVATE_KEY}|{_QUOTED_VALUE}|{_BARE_VALUE}|{_RANDOM_LOOKING_TOKEN})"

# Token prefixes used by well-known services.
ISSUER_PREFIXES = (
    "-----BEGIN AIza AKIA ASIA eyJ gho_ ghp_ ghs_ github_pat_ glpat- hf_ npm_ pypi- rk_live_ sk- "
    "sk_live_ xoxb- xoxp-"
).split()

# Common words in English and source code, in alphabetical order.
DICTIONARY = """
    access account admin api app application args auth base bucket build cache change class client
    code config connection content context create data database default delete dev element enable
    env environ error event example factory false field file form function get handler header hello
    here host index info input insert instance item key length list load local login manager message
    method model module name new none null number object option output page param pass password path
    private process production project property provider public query read replace request required
    resource response result secret server service session set setting state store string system
    table test text the this time token true type undefined update user value variable word your
""".split()

_SETTINGS_PATH = (
    r"(?i)\.(env|ini|cfg|conf|json|pem|properties|toml|ya?ml)$|config|secret|setting"
)
_SAMPLE_PATH = (
    r"(?i)(^|[/_.-])(test|doc|example|fixture|sample|readme|lock|sum)s?($|[/_.-])"
)
_COMMENT_MARKER = r"""["',; \t]*(?:#|//|\()[ \t]*"""
_CLASS_CHANGE = (
    "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
)


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(sorted(words, key=len, reverse=True))})"


def features(path: Column, before: Column, value: Column, after: Column) -> Column:
    """Build a feature vector from a candidate ``value``, its surrounding text and its file path."""

    def is_preceded_by(words: list[str]) -> Column:
        assignment = (
            rf"""{_regex_alternation(words)}\w{{0,8}}["'\]]?\s*[=:>]+\s*["']?"""
        )
        return before.rlike(
            rf"(?i)({assignment}|(?<![a-z]){_regex_alternation(words)}(\W+is)?\W+)\z"
        )

    def build_feature_vector(length: Column) -> Column:
        def match_ratio(pattern: str) -> Column:
            return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

        is_short = length <= _MAX_PLACEHOLDER_CHARS
        is_placeholder = is_short & value.rlike(
            f"(?i){_regex_alternation(PLACEHOLDER_WORDS)}"
        )
        is_url_password = before.rlike(r"://[^\s/:]*:\z") & after.startswith("@")
        feature_exprs = (
            length,
            match_ratio(_CLASS_CHANGE),
            match_ratio(r"(.)(?=\1)"),
            match_ratio("[0-9]"),
            match_ratio("[A-Z]"),
            match_ratio("[0-9a-f]"),
            match_ratio(f"(?i){_regex_alternation(DICTIONARY)}"),
            value.rlike(f"^{_regex_alternation(ISSUER_PREFIXES)}"),
            is_placeholder | value.rlike(r"^[$%{\[]"),
            path.rlike(_SETTINGS_PATH),
            path.rlike(_SAMPLE_PATH),
            is_preceded_by(CREDENTIAL_WORDS) | is_url_password,
            is_preceded_by(HARMLESS_WORDS),
            after.rlike(
                rf"(?i)^[(\[]|^{_COMMENT_MARKER}{_regex_alternation(PLACEHOLDER_WORDS)}"
            ),
        )
        return F.array(
            *[F.coalesce(expr.cast("double"), F.lit(0.0)) for expr in feature_exprs]
        )

    return let(F.greatest(F.length(value), F.lit(1)), build_feature_vector)
