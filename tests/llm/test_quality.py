from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tarebook.llm import quality, queries
from tarebook.llm.decision_lists import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id LONG, quality INT"


def reference_counts(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_counts_and_base_filters_match_reference(spark):
    def make_numbered_words(start: int, stop: int) -> str:
        return " ".join(f"w{n}" for n in range(start, stop))

    boundary_texts = [
        make_numbered_words(0, 49),
        make_numbered_words(0, 50),
        f"{make_numbered_words(0, 75)} {make_numbered_words(0, 25)}",
        f"{make_numbered_words(0, 74)} {make_numbered_words(0, 25)}",
    ]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a\na\n a\n \n \na\r\n",
        generate_text(0, 200_000),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "kept", "n_words"
    ).coalesce(1)
    results = collect_by_id(quality.classify_quality(docs, DecisionList()))
    for doc_id, text in enumerate(texts):
        assert reference_counts(text).items() <= results[doc_id].items()
    assert [results[doc_id]["kept"] for doc_id in range(4)] == [
        False,
        True,
        True,
        False,
    ]


def test_learns_conjunctions_despite_label_noise():
    rng = np.random.default_rng(1)

    def generate_dataset(size: int):
        x = dict(zip("abcd", rng.random((4, size))))
        return x, ~((x["a"] > 0.7) & (x["b"] <= 0.4) | (x["c"] > 0.9))

    features, labels = generate_dataset(6000)
    model = learn_decision_list(features, labels ^ (rng.random(6000) < 0.05))
    test_features, test_labels = generate_dataset(6000)
    rejected = np.any([rule.holds(test_features) for rule in model.rules], axis=0)
    assert model.default and np.mean(rejected != test_labels) > 0.98
    assert (
        len(model.rules) <= 4 and max(len(rule.conditions) for rule in model.rules) >= 2
    )


def test_learns_no_rules_from_noise_or_constant_features():
    rng = np.random.default_rng(2)
    features = {"noise": rng.random(2000), "constant": np.ones(2000)}
    assert learn_decision_list(features, rng.random(2000) < 0.7) == DecisionList()


def test_first_matching_rule_takes_precedence(spark):
    keep_high = Rule((Condition("x", True, 5),), True, 1, 0)
    rules = DecisionList((keep_high, Rule((Condition("x", True, 2),), False, 1, 0)))
    features = {"x": F.col("id")}
    df = spark.range(2, 7, 2)
    result_df = df.select("id", rules.verdict(features), rules.deciding_rule(features))
    assert collect_sorted_rows(result_df) == [
        (2, True, None),
        (4, False, "x > 2"),
        (6, True, "x > 5"),
    ]


def test_rules_learned_from_dirty_labels_generalise_to_unlabelled_rows(spark):
    texts = [
        generate_text(n, 80).upper() if n % 4 == 0 else generate_text(n, 80)
        for n in range(120)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (0, 1),
        (61, None),
        (None, 0),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*texts, None]), "counts", "is_good"
    )
    rules = quality.learn_quality_rules(
        docs, make_df(spark, LABELS_SCHEMA, labels), max_examples=50
    )
    filtered_df = quality.filter_by_quality(docs, rules)
    assert filtered_df.schema == docs.schema
    assert sorted(collect_by_id(filtered_df)) == [n for n in range(120) if n % 4]
    assert [rule.conditions[0].feature for rule in rules.rules] == ["capital_share"]


def test_empty_tables(spark):
    docs = documents(spark, [])
    rules = quality.learn_quality_rules(docs, make_df(spark, LABELS_SCHEMA, []))
    assert (
        rules == DecisionList()
        and quality.classify_quality(docs, rules).collect() == []
    )


def test_accuracy_on_held_out_sample_labels(spark, data_dir):
    docs, labels = (
        spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels")
    )
    rules = quality.learn_quality_rules(docs, labels.where("doc_id % 2 = 0"))
    predictions_df = quality.classify_quality(docs, rules).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    base_passed_df = predictions_df.where("NOT base_failed")
    [accuracy] = base_passed_df.selectExpr("avg(int(kept = (quality = 1)))").first()
    assert accuracy > 0.99


def test_sample_counts_match_reference(spark, data_dir):
    results = collect_by_id(queries.quality_verdicts(spark, data_dir))
    for doc in read_sample_rows(data_dir):
        row = results[doc["doc_id"]]
        assert reference_counts(doc["text"]).items() <= row.items()
        assert not (row["base_failed"] and row["kept"])
