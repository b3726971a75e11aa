"""Tests for secret scanning. All credentials are randomly generated and grant no access."""

import random
import string

import pytest

from tenure.llm.secret_examples import generate_synthetic_findings
from tenure.llm.secret_scan import fit_secret_forest, redact_secrets, scan_secrets
from tests.llm.corpus import make_documents, make_df, generate_text, runs_python
from tests.tables import assert_same_rows, collect_rows

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits

# Each entry is (line template, value alphabet, value length).
SECRET_TEMPLATES = [
    ("password={}", HEX, 18),
    ('token = "{}"', HEX, 40),
    ("AKIA{}", string.ascii_uppercase + "234567", 16),
    ("export SERVICE_SECRET_ACCESS_KEY={}", MIXED + "/+", 40),
    ('{{"apiKey": "{}"}}', MIXED, 32),
    ("Authorization: Bearer {}", MIXED, 48),
    ("postgres://app:{}@db.internal/main", MIXED, 16),
    ("ghp_{}", MIXED, 36),
]
NON_SECRET_TEMPLATES = [
    ("fixed in commit {}", HEX, 40),
    ("sha256: {}", HEX, 64),
    ("card {}", string.digits, 16),
    ("Donau{}", string.ascii_lowercase, 17),
    ("https://site.test/docs/getting-started/page{}", string.digits, 2),
    ("password=${{DATABASE_PASSWORD}}{}", " ", 1),
    ("api_key = YOUR_API_KEY_GOES_HERE{}", " ", 1),
    ("token: {}", "x", 24),
    ("new DefaultConnectionFactoryProvider{}", string.digits, 1),
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def render_templates(templates, seed):
    rng = random.Random(seed)
    lines = [
        template.format("".join(rng.choices(alphabet, k=length)))
        for template, alphabet, length in templates * 15
    ]
    return [
        f"{generate_text(index, 12)} {line}\n{generate_text(-index, 12)}"
        for index, line in enumerate(lines)
    ]


def test_detects_unseen_secrets_with_few_false_positives(spark, forest):
    secret_texts = render_templates(SECRET_TEMPLATES, 1)
    clean_texts = render_templates(NON_SECRET_TEMPLATES, 2)
    findings_df = scan_secrets(
        make_documents(spark, enumerate(secret_texts + clean_texts)), forest
    )
    assert not runs_python(findings_df)
    predictions = collect_rows(findings_df, "doc_id", "is_secret")
    assert len({doc_id for doc_id, _ in predictions}) == len(secret_texts + clean_texts)
    flagged_ids = {doc_id for doc_id, is_secret in predictions if is_secret}
    false_negatives = [
        text for doc_id, text in enumerate(secret_texts) if doc_id not in flagged_ids
    ]
    false_positives = [
        text
        for doc_id, text in enumerate(clean_texts, start=len(secret_texts))
        if doc_id in flagged_ids
    ]
    assert len(false_negatives) <= 0.03 * len(secret_texts) and len(
        false_positives
    ) <= 0.03 * len(clean_texts), (false_negatives, false_positives)


def test_finding_spans_match_redacted_text(spark, forest):
    value = "".join(random.Random(3).choices(MIXED, k=64))
    pem_block = "\n".join(
        [
            "-----BEGIN RSA PRIVATE KEY-----",
            value,
            value,
            "AA==",
            "-----END RSA PRIVATE KEY-----",
        ]
    )
    templates = [
        ("password={0}", value),
        ("🙂é unbelievablylongwordindeed token: {0} and secret='{0}' end", value),
        (generate_text(1, 60_000) + " key={0}", value),
        ("before\n{0}\nafter", pem_block),
    ]
    texts = [template.format(secret) for template, secret in templates]
    docs_df = make_documents(
        spark, [*enumerate(texts), (0, texts[0]), (None, texts[0]), (8, None), (9, "")]
    )
    findings = collect_rows(
        scan_secrets(docs_df, forest),
        "doc_id",
        "start",
        "end",
        "candidate",
        "is_secret",
    )
    assert all(
        texts[doc_id or 0][start:end] == candidate
        for doc_id, start, end, candidate, _ in findings
    )
    assert_same_rows(
        [(row[0],) for row in findings if row[-1]],
        [(0,), (1,), (1,), (2,), (3,), (None,)],
    )

    redacted_df = redact_secrets(docs_df, forest)
    assert redacted_df.columns == docs_df.columns and not runs_python(redacted_df)
    redacted_texts = [template.format("<SECRET>") for template, _ in templates]
    expected = [
        *enumerate(redacted_texts),
        (0, redacted_texts[0]),
        (None, redacted_texts[0]),
        (8, None),
        (9, ""),
    ]
    assert_same_rows(collect_rows(redacted_df, "doc_id", "text"), expected)


def test_forest_learns_path_features_from_labelled_findings(spark):
    rng = random.Random(4)
    path_labels = {"config/prod.env": True, "tests/login.py": False}
    labelled_rows = [
        ("".join(rng.choices(MIXED, k=24)), "token=", "", *path_label)
        for path_label in list(path_labels.items()) * 200
    ]
    ddl = (
        "candidate string, before string, after string, path string, is_secret boolean"
    )
    forest = fit_secret_forest(
        make_df(
            spark,
            [*labelled_rows, (None,) * 5, ("unlabelled", None, None, None, None)],
            ddl,
        )
    )
    docs_df = make_documents(
        spark,
        [
            (1, "token=" + "".join(rng.choices(MIXED, k=24)), path)
            for path in path_labels
        ],
    )
    assert (
        dict(collect_rows(scan_secrets(docs_df, forest), "path", "is_secret"))
        == path_labels
    )
    assert (
        collect_rows(
            scan_secrets(docs_df, fit_secret_forest(make_df(spark, [], ddl))),
            "is_secret",
        )
        == [(False,)] * 2
    )


def test_empty_input_returns_no_rows(spark, forest):
    empty_df = make_documents(spark, [])
    assert (
        collect_rows(scan_secrets(empty_df, forest))
        == collect_rows(redact_secrets(empty_df, forest))
        == []
    )
