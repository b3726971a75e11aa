"""Synthetic labelled findings to bootstrap a secret scanner until enough real findings have been reviewed.

Findings are generated from the rules below. All values are derived from hashes; none is a real credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    concat,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_replace,
    repeat,
    right,
    sha2,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
)

from tenure.llm.secret_features import (
    CREDENTIAL_WORDS,
    DICTIONARY,
    IDENTIFIER_WORDS,
    ISSUER_PREFIXES,
)

_ASSIGNMENTS = ["=", ": ", " = ", '="', ' = "', "='", '": "', " "]
_NON_SECRET_NAMES = [
    "name",
    "class",
    "title",
    "path",
    "version",
    "href",
    "phone",
    "order",
    "note",
]
_PROSE = ["", "see ", "and then the ", "as follows.\n", "| ", "(", "for example "]
_PLACEHOLDERS = ["x" * 24, "X" * 16, "YOUR_KEY_GOES_HERE"]
_PATHS = [
    None,
    "",
    "web",
    "src/main.py",
    "config/prod.env",
    "deploy/settings.ini",
    "tests/fixtures.py",
    "docs/api.md",
]
_SAMPLE_PATHS = ["tests/test_login.py", "docs/readme.md", "examples/client.js"]


def generate_synthetic_findings(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate credentials and common false positives with `candidate`, `before`, `after`, `path` and `is_secret`."""
    random_alphanumeric = regexp_replace(
        base64(unhex(sha2(col("id").cast("string"), 512))), r"[^A-Za-z0-9]", ""
    )
    fragments = spark.range(num_rows).withColumns(
        {
            "noise": random_alphanumeric,
            "hexadecimal": sha2(col("id").cast("string"), 256),
            "words": array(
                *(_deterministic_choice(f"word {i}", DICTIONARY) for i in range(4))
            ),
            "credential": concat(
                _deterministic_choice("name", CREDENTIAL_WORDS),
                _deterministic_choice("assignment", _ASSIGNMENTS),
            ),
            "identifier": concat(
                _deterministic_choice("name", IDENTIFIER_WORDS),
                _deterministic_choice("assignment", _ASSIGNMENTS),
            ),
            "plain": concat(
                _deterministic_choice("name", _NON_SECRET_NAMES),
                _deterministic_choice("assignment", _ASSIGNMENTS),
            ),
            "prose": _deterministic_choice("prose", _PROSE),
        }
    )
    credential, identifier, plain, prose = map(
        col, ("credential", "identifier", "plain", "prose")
    )
    non_secret_context = _deterministic_choice("place", [identifier, plain, prose])
    any_context = _deterministic_choice("place", [credential, identifier, plain, prose])
    letters = lower(regexp_replace("noise", r"\d", ""))
    digits = translate("hexadecimal", "abcdef", "135790")
    card_number = regexp_replace(left(digits, lit(16)), "(....)(?!$)", "$1-")
    word, symbol = col("words")[0], _deterministic_choice("sign", "!#@")

    secrets = [
        _build_finding(credential, _random_prefix("hexadecimal", 12, 64)),
        _build_finding(credential, _random_prefix("noise", 10, 64)),
        _build_finding(
            credential,
            concat(
                _random_prefix("noise", 4, 12),
                _deterministic_choice("sign", "!#@/+-_"),
                right("noise", lit(7)),
            ),
        ),
        _build_finding(
            credential,
            concat(
                initcap(_random_prefix(letters, 6, 10)),
                _random_prefix(digits, 2, 4),
                symbol,
            ),
        ),
        _build_finding(
            any_context,
            concat(
                _deterministic_choice("issuer", ISSUER_PREFIXES),
                _random_prefix("noise", 20, 80),
            ),
        ),
        _build_finding(
            any_context,
            concat(
                _deterministic_choice("issuer", ["AKIA", "ASIA"]),
                upper(_random_prefix("noise", 16, 16)),
            ),
        ),
        _build_finding(
            any_context, concat(lit("AKIA"), upper(_random_prefix(letters, 16, 16)))
        ),
    ]
    false_positives = [
        _build_finding(non_secret_context, _random_prefix("hexadecimal", 12, 64)),
        _build_finding(
            non_secret_context,
            regexp_replace(
                "hexadecimal", "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
            ),
        ),
        _build_finding(identifier, _random_prefix("noise", 16, 80)),
        _build_finding(
            non_secret_context,
            _deterministic_choice(
                "number", [_random_prefix(digits, 8, 24), card_number]
            ),
        ),
        _build_finding(
            non_secret_context,
            _random_prefix(
                _deterministic_choice(
                    "case", [letters, initcap(letters), upper(letters)]
                ),
                8,
                40,
            ),
        ),
        _build_finding(
            non_secret_context,
            concat(
                _random_prefix(letters, 4, 20),
                _deterministic_choice("sign", "-_/.@"),
                right(letters, lit(11)),
            ),
        ),
        _build_finding(
            any_context,
            regexp_replace(
                array_join("words", " "),
                " ",
                _deterministic_choice("joint", ["_", "-", "/", ".", ""]),
            ),
        ),
        _build_finding(any_context, array_join(transform("words", initcap), "")),
        _build_finding(
            any_context,
            concat(
                upper(array_join("words", "_")), _deterministic_choice("end", ["", "="])
            ),
        ),
        _build_finding(
            credential,
            concat(
                _deterministic_choice("use", ["${", "$", "{{", "getenv(", "settings["]),
                word,
                lit("_"),
                word,
            ),
        ),
        _build_finding(
            credential,
            repeat(
                _deterministic_choice("mask", "xX*0."),
                8 + pmod("id", lit(31)).cast("int"),
            ),
        ),
        _build_finding(
            any_context,
            concat(
                _deterministic_choice("issuer", ISSUER_PREFIXES),
                _deterministic_choice("rest", _PLACEHOLDERS),
            ),
        ),
        _build_finding(
            concat(lit("dummy_"), credential),
            _random_prefix("noise", 10, 40),
            _deterministic_choice("path", _SAMPLE_PATHS),
        ),
    ]
    is_secret = col("id") % 5 < 2
    finding = when(is_secret, _deterministic_choice("kind", secrets)).otherwise(
        _deterministic_choice("kind", false_positives)
    )
    return fragments.select(inline(array(finding)), is_secret.alias("is_secret"))


def _build_finding(
    before: Column, candidate: Column, path: Column | None = None
) -> Column:
    return struct(
        candidate.alias("candidate"),
        before.alias("before"),
        _deterministic_choice("after", _PROSE).alias("after"),
        (_deterministic_choice("path", _PATHS) if path is None else path).alias("path"),
    )


def _deterministic_randint(salt: str, upper_bound: int) -> Column:
    """Return an integer in [0, `upper_bound`) that is deterministic per row and independent across salts."""
    return pmod(F.hash("id", lit(salt)), lit(upper_bound))


def _deterministic_choice(salt: str, choices: Sequence) -> Column:
    return array(*map(lit, choices))[_deterministic_randint(salt, len(choices))]


def _random_prefix(text: Column | str, min_length: int, max_length: int) -> Column:
    return left(
        text, min_length + _deterministic_randint("length", max_length - min_length + 1)
    )
