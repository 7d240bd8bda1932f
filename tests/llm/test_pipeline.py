import zlib

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
LABELS_SCHEMA = "doc_id LONG, quality INT, toxic INT"


def write_input_tables(spark, base_dir, docs: list[tuple], labels: list[tuple]) -> str:
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, docs), "kept", "score", "spans", "fingerprint"
    )
    docs_df.write.parquet(f"{base_dir}/documents.parquet")
    make_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{base_dir}/labels.parquet")
    return str(base_dir)


def test_each_stage_is_applied_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 80) for n in range(40)} | {
        40: generate_text(40, 5000)
    }
    uppercase_texts = {n: generate_text(n, 80).upper() for n in range(100, 112)}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, 200))
    foreign_text = generate_text(300, 80, "ка то ми ру сен ло")
    # Fake email address for testing.
    pii_text = f"{generate_text(500, 80)} ann@example.org"
    known_lang_texts = (
        clean_texts
        | uppercase_texts
        | edge_cases
        | {400: clean_texts[3].replace(" ", "\n", 1), 500: pii_text}
    )
    rows = [
        (n, text, "aa", "web", text and len(text) or None)
        for n, text in known_lang_texts.items()
    ]
    rows += [(300, foreign_text, None, None, None), rows[0]]
    labels = [(n, int(n < 100), None) for n in [*range(30), *range(100, 110)]]
    base_dir = write_input_tables(spark, tmp_path, rows, labels)

    docs = source_df = spark.read.parquet(f"{base_dir}/documents.parquet")
    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, base_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
        assert docs.dtypes == source_df.dtypes
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert ids_per_stage == [
        [0, *clean_texts, 300, 400, 500],
        [0, *clean_texts, 400, 500],
        *[[*clean_texts, 500]] * 2,
    ]
    expected_texts = clean_texts | {500: pii_text.replace("ann@example.org", "[EMAIL]")}
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected_texts.items()
    ]

    packed_df = corpus_pipeline.run(spark, base_dir)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        corpus_pipeline.pack_sequences(spark, docs, base_dir)
    )
    completeness_df = packed_df.groupBy("doc_id").agg(
        F.expr("sum(length) = max(doc_tokens)")
    )
    assert collect_sorted_rows(completeness_df) == [
        (doc_id, True) for doc_id in expected_texts
    ]
    assert all(
        zlib.crc32(ids) == crc
        for ids, crc in collect_sorted_rows(packed_df, "ids", "ids_crc32")
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
