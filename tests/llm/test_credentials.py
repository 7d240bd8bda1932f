"""All credentials in this module are fake test data."""

import hashlib
import random
import re

from tarebook.llm import queries
from tarebook.llm.credentials import HIGH_CONFIDENCE_KINDS, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df

FAKE_ACCESS_KEY = "AKIA" + "MADEUP01" * 2
FAKE_TOKEN = "mAd3uPq7Zx9Lk2Vb8Nw4Rt6Yh1Gf5Dj0Sc/EoXiB"


def reference_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, *texts: str, reach: int = 300) -> list[list[tuple]]:
    results = collect_by_id(scan_secrets(documents(spark, texts), reach))
    return [
        [
            (f["kind"], text[f["start"] : f["end"]], f["linked"])
            for f in results[doc_id]["findings"]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_high_confidence_findings_match_reference_patterns(spark):
    rng = random.Random(0)
    keywords = ["token", "PassWd", "API_key", "ſecret", "toKen", "AKIA"]
    fragments = [
        *keywords,
        *"==: \"'é😀\n",
        "0123456789AB",
        "abcdef012345",
        "x1",
        FAKE_TOKEN,
        "host=a.example",
    ]
    texts = ["".join(rng.choices(fragments, k=50)) for _ in range(600)]
    results = collect_by_id(scan_secrets(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        spans = [(f["kind"], f["start"], f["end"]) for f in results[doc_id]["findings"]]
        assert [
            span for span in spans if span[0] in HIGH_CONFIDENCE_KINDS
        ] == reference_secret_spans(text)


def test_low_confidence_findings_are_reported_only_when_linked(spark):
    assert collect_findings(
        spark,
        f"build {FAKE_TOKEN} and {FAKE_TOKEN[::-1]}",
        "user=ann host=db.example.org https://example.org/docs",
        "user=ann AbstractSingletonProxyFactoryBean",
        f"{FAKE_TOKEN} goes with {FAKE_ACCESS_KEY}",
        "DB_USER=ann\nDB_PASS=hunter2\nDB_HOST=db.example.org",
        "postgres://ann:hunter2@db.example.org:5432/shop",
    ) == [
        [],
        [],
        [],
        [("secret", FAKE_TOKEN, True), ("access", FAKE_ACCESS_KEY, True)],
        [
            ("identifier", "USER=ann", True),
            ("secret", "PASS=hunter2", True),
            ("endpoint", "HOST=db.example.org", True),
        ],
        [
            ("identifier", "ann", True),
            ("secret", "hunter2", True),
            ("endpoint", "db.example.org:5432", True),
        ],
    ]


def test_detects_password_before_host_with_or_without_url(spark):
    # Fake credentials for testing.
    login = "ann:hunter2@db.example.org"
    expected = [("secret", "hunter2", True), ("endpoint", "db.example.org", True)]
    assert collect_findings(spark, login, f"{login}\n\nhttps://example.org/docs") == [
        expected,
        expected,
    ]


def test_email_domain_is_not_an_endpoint_with_or_without_url(spark):
    # Fake credentials for testing.
    texts = ["pwd=hunter2 ann@example.org.", "pwd=hunter2 ann@10.0.0.1"]
    expected = [[], [("secret", "pwd=hunter2", True), ("endpoint", "10.0.0.1", True)]]
    texts_with_url = [f"{text}\n\nhttps://example.org/docs" for text in texts]
    assert collect_findings(spark, *texts, *texts_with_url) == expected * 2


def test_linking_respects_max_distance_and_scope_boundaries(spark):
    unlinked_gaps = [" " * 21, "\n\n", "\r\n \r\n", "\n[other]\n", "\n---\n"]
    linked_gaps = [" " * 20, "\n"]
    texts = [
        f"{a}{gap}{b}"
        for gap in unlinked_gaps + linked_gaps
        for a, b in ((FAKE_ACCESS_KEY, FAKE_TOKEN), (FAKE_TOKEN, FAKE_ACCESS_KEY))
    ]
    results = collect_findings(spark, *texts, reach=20)
    assert results[:10] == [[("access", FAKE_ACCESS_KEY, False)]] * 10
    assert [len(findings) for findings in results[10:]] == [2] * 4


def test_does_not_link_across_rows_with_duplicate_ids(spark):
    rows = [
        (1, FAKE_ACCESS_KEY),
        (1, FAKE_TOKEN),
        (None, FAKE_ACCESS_KEY),
        (None, FAKE_TOKEN),
    ]
    results = scan_secrets(make_df(spark, "doc_id LONG, text STRING", rows)).collect()
    assert sorted(len(row.findings) for row in results) == [0, 0, 1, 1]


def test_handles_edge_cases_long_texts_and_many_findings(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(0, 100_000)} token{' ' * 100_000} {'a:' * 100_000}:// {FAKE_ACCESS_KEY}",
    ]
    texts.append(f"{FAKE_ACCESS_KEY} {FAKE_TOKEN} " * 10_000)
    results = collect_by_id(
        scan_secrets(
            with_conflicting_columns(documents(spark, texts), "findings", "found")
        )
    )
    counts = [len(results[doc_id]["findings"]) for doc_id in range(len(texts))]
    assert counts == [0] * len(EDGE_CASE_TEXTS) + [1, 20_000]
    assert scan_secrets(documents(spark, [])).collect() == []


def test_sample_findings_match_reference_patterns(spark, data_dir):
    results = collect_by_id(queries.leaked_secrets(spark, data_dir))
    for doc in read_sample_rows(data_dir):
        row = results[doc["doc_id"]]
        serialised_spans = ",".join(
            "%s:%d:%d" % span for span in reference_secret_spans(doc["text"])
        )
        assert row["spans"] == serialised_spans
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind)
            for kind in HIGH_CONFIDENCE_KINDS
        )
