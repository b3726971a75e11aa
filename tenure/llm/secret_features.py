"""Feature extraction for the secret scanner's random forest classifier."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    translate,
)

# Words that are common in identifiers, settings and placeholders.
DICTIONARY = """
    access account admin and api app application array auth base bearer buffer build cache change class client code
    component config connection content context controller create data database default delete demo dummy element
    enable enter env environ error event example export factory fake false field file for format from function get
    goes handler header here host http import index info input insert instance interface internal item key length
    list local login main manager message method model module name new none not null number object option output
    package page param pass password path placeholder private process project property provider public query read
    redacted replace request required resource response result sample secret server service session set setting
    source state static string system table template test text the this token true type undefined update user util
    value version view window with write your
""".split()

# Keywords that indicate what kind of value follows.
CREDENTIAL_WORDS = "password passwd passphrase pwd secret token key credential credentials auth bearer basic".split()
IDENTIFIER_WORDS = "commit revision hash checksum digest md5 sha sha1 sha256 sha512 etag integrity uuid guid id".split()

# Keywords that mark a value as a placeholder.
PLACEHOLDER_WORDS = (
    "example sample dummy fake placeholder changeme redacted your xxxx".split()
)

# Path keywords that suggest placeholder values and real configuration, respectively.
SAMPLE_PATH_WORDS = (
    "test tests spec fixtures mock mocks example examples docs readme lock".split()
)
SETTINGS_PATH_WORDS = "env config conf settings credentials secrets deploy prod properties ini pem".split()

# Prefixes of credentials from well-known issuers, JWTs and private keys.
ISSUER_PREFIXES = """
    AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- npm_ sk_live_ sk- xoxb- xoxp- eyJ -----BEGIN
""".split()


def extract_finding_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Build feature columns from a candidate, its surrounding text and its file path."""
    before, after, path = (
        lower(coalesce(text, lit(""))) for text in (before, after, path)
    )
    length = greatest(F.length(candidate), lit(1))
    char_classes = translate(
        candidate, string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10
    )
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    placeholder_pattern = "|".join(PLACEHOLDER_WORDS)

    def match_ratio(text: Column, pattern: str) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    return {
        "length": length,
        "class_transitions": regexp_count(char_classes, lit(r"(.)(?!\1|$)")) / length,
        "repeated_characters": match_ratio(candidate, r"(.)(?=\1)"),
        "digits": match_ratio(char_classes, "0"),
        "capitals": match_ratio(char_classes, "A"),
        "symbols": match_ratio(char_classes, "[^aA0]"),
        "is_hexadecimal": candidate.rlike("^[0-9a-fA-F-]+$"),
        "is_expression": candidate.rlike(r"^[$%{]|[(\[]"),
        "has_issuer_prefix": candidate.rlike(f"^(?:{'|'.join(ISSUER_PREFIXES)})"),
        "dictionary_coverage": match_ratio(lower(candidate), dictionary_pattern),
        "holds_placeholder_word": lower(candidate).rlike(placeholder_pattern),
        "in_sample_path": _has_word(path, SAMPLE_PATH_WORDS),
        "in_settings_path": _has_word(path, SETTINGS_PATH_WORDS),
        "is_assigned": before.rlike("[=:] ?[\"']?$"),
        "follows_credential_word": _ends_with_word(before, CREDENTIAL_WORDS)
        | before.rlike(r"://[^/\s:]*:$"),
        "follows_identifier_word": _ends_with_word(before, IDENTIFIER_WORDS),
        "near_placeholder_word": concat(before, after).rlike(placeholder_pattern),
    }


def _has_word(text: Column, words: list[str]) -> Column:
    return text.rlike(f"(?<![a-z])(?:{'|'.join(words)})(?![a-z])")


def _ends_with_word(text: Column, words: list[str]) -> Column:
    return text.rlike(f"(?:{'|'.join(words)})(?: is)?[\\s\"'=:\\]]{{1,6}}$")
