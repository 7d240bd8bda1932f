"""All names, addresses and numbers in this module are fake test data."""

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import product

import pytest

from tarebook.llm import queries
from tarebook.llm.sanitisation import (
    SanitisationPolicy,
    find_disclosing_terms,
    replace_with_sanitised_text,
    sanitise,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

TEST_CARD_NUMBER = "4111111111111111"


def passes_luhn(digits: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2] + doubled)) % 10 == 0


def reference_identifier_spans(text: str | None) -> list[tuple[str, int, int]]:
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    spans = []
    for kind, pattern in patterns.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


def get_spans(row: dict) -> list[tuple]:
    return [tuple(span.values()) for span in row["spans"]]


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"1.. -+@a_(é",
        "255",
        "256",
        "007",
        "1.2.3",
        "b.c",
        "😀",
        "+1 555",
        TEST_CARD_NUMBER,
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(600)]
    results = collect_by_id(
        sanitise(documents(spark, texts), risky=make_df(spark, "term STRING", []))
    )
    for doc_id, text in enumerate(texts):
        assert [
            s for s in get_spans(results[doc_id]) if s[0] != "number"
        ] == reference_identifier_spans(text)


def test_identifiers_are_masked_even_among_other_digits(spark):
    texts = [
        "😀 ann@example.org, 10.0.0.1.",
        f"+1 (555) 010-9999 {TEST_CARD_NUMBER} 12345 4111111111111112",
    ]
    assert collect_sorted_rows(
        replace_with_sanitised_text(documents(spark, texts))
    ) == [
        (0, "😀 [EMAIL], [IP]."),
        (1, "[NUMBER] [NUMBER] 12345 4111111111111112"),
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where `Quorvath` co-occurs with one email in six distinct texts and `the` is common."""
    mention = "the (Quorvath), ann@example.org"
    cooccurring_texts = [
        f"{generate_text(n, 40)} {mention} {generate_text(n + 500, 40)}"
        for n in range(6)
    ]
    duplicates = [f"{generate_text(50, 40)} zelbrith bob@example.org"] * 30
    background_texts = [f"the {generate_text(100 + n, 60)}" for n in range(63)]
    return documents(
        spark,
        [
            "Ask the QUORVATH! Or zelbrith.",
            *cooccurring_texts,
            *duplicates,
            *background_texts,
        ],
    )


def test_disclosure_is_mutual_information_over_information_content(corpus, either_size):
    [result] = find_disclosing_terms(corpus).collect()
    assert result[:3] == ("quorvath", "ann@example.org", 6)
    # The 30 duplicates count as one group, so the 100 texts form 71 groups.
    assert result.disclosure == pytest.approx(
        math.log((6 / 7) / (6 / 71)) / -math.log(6 / 71)
    )
    assert find_disclosing_terms(
        corpus, SanitisationPolicy(max_disclosure=0.99)
    ).isEmpty()


@pytest.mark.parametrize("copied", [0, 1], ids=["term alone", "term and entity"])
def test_duplicates_do_not_change_disclosure_scores(spark, corpus, copied):
    duplicates_df = documents(spark, [collect_by_id(corpus)[copied]["text"]] * 3000)
    expected = collect_sorted_rows(find_disclosing_terms(corpus))
    assert (
        expected
        and collect_sorted_rows(find_disclosing_terms(corpus.union(duplicates_df)))
        == expected
    )


def test_term_entity_cooccurrence_ignores_distance(spark):
    cooccurring_texts = [
        f"Quorvath {generate_text(n, 200)} ann@example.org" for n in range(5)
    ]
    docs = documents(
        spark, [*cooccurring_texts, *(generate_text(n, 200) for n in range(10, 60))]
    )
    assert ("quorvath", "ann@example.org", 5, 1.0) in collect_sorted_rows(
        find_disclosing_terms(docs)
    )
    assert collect_by_id(replace_with_sanitised_text(docs))[0]["text"].startswith(
        "[REMOVED] "
    )


def test_near_duplicates_are_not_counted_as_separate_occurrences(spark):
    words = generate_text(7, 200).split()
    edited_texts = [
        " ".join([*words[:n], f"edit{n}", *words[n + 1 :]]) for n in range(200)
    ]
    near_duplicates = [f"zelbrith {text} bob@example.org" for text in edited_texts]
    docs = documents(
        spark, [*near_duplicates, *(generate_text(n, 60) for n in range(10, 60))]
    )
    assert find_disclosing_terms(docs, SanitisationPolicy(min_sightings=2)).isEmpty()


def test_disclosing_terms_match_brute_force(spark, either_size):
    emails = [f"user{n}@example.org" for n in range(4)]
    texts = [
        " ".join(
            [
                generate_text(n, 60),
                *(email for step, email in enumerate(emails, 3) if n % step**2 == 0),
            ]
        )
        for n in range(200)
    ]
    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        for word in text.split():
            inverted_index[word].add(doc_id)
    expected = {}
    for term, entity in product(inverted_index.keys() - emails, emails):
        cooccurrences = len(inverted_index[term] & inverted_index[entity])
        entity_prior = len(inverted_index[entity]) / len(texts)
        if cooccurrences >= 3:
            disclosure = math.log(
                cooccurrences / len(inverted_index[term]) / entity_prior
            ) / -math.log(entity_prior)
            if disclosure >= 0.4:
                expected[term, entity, cooccurrences] = disclosure
    docs = documents(spark, texts + texts[:50]).repartition(2)
    results = collect_sorted_rows(
        find_disclosing_terms(docs, SanitisationPolicy(max_disclosure=0.4))
    )
    assert expected and {row[:3]: row[3] for row in results} == pytest.approx(expected)


def test_risky_term_is_redacted_in_every_document(corpus, either_size):
    results = collect_by_id(
        sanitise(with_conflicting_columns(corpus, "spans", "term", "own"))
    )
    assert results[0]["sanitised"] == "Ask the [REMOVED]! Or zelbrith."
    assert get_spans(results[0]) == [("term", 8, 16)]
    assert " the ([REMOVED]), [EMAIL] " in results[1]["sanitised"]
    assert all(results[n]["sanitised"] == results[n]["text"] for n in range(37, 100))


def test_terms_are_generalised_to_nearest_safe_ancestor(spark):
    sensitive_texts = [
        f"{generate_text(n, 30)} Grey Fever vexatrin antivexal {generate_text(n + 500, 30)}"
        for n in range(5)
    ]
    docs = documents(
        spark,
        [
            *sensitive_texts,
            *(f"medicine {generate_text(n, 30)}" for n in range(10, 60)),
        ],
    )
    taxonomy = {
        "vexatrin": "antivexal",
        "antivexal": "medicine",
        "grey fever": "illness",
    }
    results = collect_by_id(
        sanitise(docs, SanitisationPolicy(protected=["grey fever"], broader=taxonomy))
    )
    assert " illness medicine medicine " in results[0]["sanitised"]
    assert [span["kind"] for span in results[0]["spans"]] == ["entity", "term", "term"]


def test_risky_ancestor_is_skipped_even_if_absent_from_corpus(spark, either_size):
    policy = SanitisationPolicy(
        broader={"vexatrin": "antivexal", "antivexal": "medicine"}
    )
    risky_terms_df = make_df(spark, "term STRING", [("vexatrin",), ("antivexal",)])
    results = collect_by_id(
        sanitise(documents(spark, ["Take vexatrin."]), policy, risky_terms_df)
    )
    assert results[0]["sanitised"] == "Take medicine."


def test_preserves_edge_case_rows_and_scans_long_texts_in_full(spark):
    long_text = f"{'a' * 300_000} {'7' * 300_000} 1.2.3.{'9' * 5000} {generate_text(0, 100_000)} "
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, f"{long_text}z@example.org"]), "sanitised"
    )
    sanitised_df = replace_with_sanitised_text(docs.union(docs))
    assert sanitised_df.columns == docs.columns
    expected = sorted([*enumerate([*EDGE_CASE_TEXTS, f"{long_text}[EMAIL]"])] * 2)
    assert collect_sorted_rows(sanitised_df, "doc_id", "text") == expected
    assert sanitise(documents(spark, [])).collect() == []


def test_sample_identifiers_match_reference_patterns(spark, data_dir):
    results = collect_by_id(queries.personal_data(spark, data_dir))
    for doc in read_sample_rows(data_dir):
        row, spans = results[doc["doc_id"]], reference_identifier_spans(doc["text"])
        serialised_spans = ",".join("%s:%d:%d" % span for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialised_spans) and bool(row["spans"]) == bool(
            spans
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == serialised_spans.count(kind)
