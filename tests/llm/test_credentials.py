"""Tests for secret detection. All keys, passwords and hosts in this file are fake."""

import hashlib
import random
import re

from shelfcast.llm.credentials import find_secrets
from shelfcast.llm.queries import secret_spans
from tests.llm import corpora

FAKE_AWS_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Zr2LpX9vKt4NbW8sYd3HcF6gJm1AeU"


def find_high_confidence_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            m for m in re.finditer(assign_pattern, text, re.I | re.A) if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (m.start(), f"{k}:{m.start()}:{m.end()}")
        for k, hits in matches.items()
        for m in hits
    ]
    return [span for _, span in sorted(spans, key=lambda span: span[0])]


def scan_for_secrets(spark, texts):
    docs = corpora.documents(spark, [(None, text) for text in texts])
    return [
        [
            (finding.kind, text[finding.start : finding.end], finding.linked)
            for finding in findings
        ]
        for text, findings in docs.select("text", find_secrets("text")).collect()
    ]


def test_high_confidence_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        "Token",
        "api_KEY",
        "passwd",
        "toKen",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
    ]
    fragments += [
        "😀",
        "abc",
        "0123456789ab",
        "AKIA",
        "ABCDEFGH",
        "user=me",
        "host=db.example",
        "=",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(600)]
    texts += [*corpora.EDGE_CASE_TEXTS, "word " * 100_000 + FAKE_AWS_ACCESS_KEY]
    rows = secret_spans(
        spark, corpora.write_corpus(tmp_path, enumerate(texts))
    ).collect()
    assert len(rows) == len(texts)
    assert all(sum(row[column] for row in rows) > 5 for column in (1, 2, 3))
    for row in rows:
        expected_spans = find_high_confidence_spans(texts[row.doc_id] or "")
        kinds = [span.split(":")[0] for span in expected_spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_reports_low_confidence_matches_linked_to_related_credentials(spark):
    texts = [
        f"😀 {FAKE_AWS_ACCESS_KEY}\n{HIGH_ENTROPY_TOKEN}",
        "user=ann pwd=h0rse! at 10.0.0.1:5432",
        "db://ann:pw@h/x",
    ]
    assert scan_for_secrets(spark, texts) == [
        [("access", FAKE_AWS_ACCESS_KEY, True), ("random", HIGH_ENTROPY_TOKEN, True)],
        [
            ("user", "user=ann", True),
            ("passphrase", "pwd=h0rse!", True),
            ("address", "10.0.0.1:5432", True),
        ],
        [("url", "db://ann:pw@h/x", True), ("url_password", "://ann:pw@", True)],
    ]


def test_ignores_isolated_distant_or_cross_scope_low_confidence_matches(spark):
    texts = [
        HIGH_ENTROPY_TOKEN,
        f"{HIGH_ENTROPY_TOKEN} pwd=h0rse!",
        "user=ann at https://example.com and 10.0.0.1",
        f"user=ann\n \n{HIGH_ENTROPY_TOKEN}",
        f"user=ann\n[other]\n{HIGH_ENTROPY_TOKEN}",
        f"user=ann{' ' * 201}{HIGH_ENTROPY_TOKEN}",
        "user=ann internationalization_localization",
    ]
    assert scan_for_secrets(spark, texts) == [[]] * len(texts)
    assert (
        len(scan_for_secrets(spark, [f"user=ann{' ' * 200}{HIGH_ENTROPY_TOKEN}"])[0])
        == 2
    )


def test_links_dense_matches_without_pairwise_comparison(spark):
    [findings] = scan_for_secrets(spark, ["user=ann token=abcdef " * 20_000])
    assert (
        findings
        == [("user", "user=ann", True), ("assign", "token=abcdef", True)] * 20_000
    )
