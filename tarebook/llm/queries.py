"""Named queries that each run a corpus operator over a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarebook.llm import (
    class_model,
    credentials,
    language,
    neighbours,
    packing,
    quality,
    sanitisation,
    sentence_pieces,
    simhash,
    warc,
)
from tarebook.llm.identifiers import IDENTIFIER_FINDERS
from tarebook.operators.sizing import checkpoint
from tarebook.session import scratch_folder
from tarebook.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, deduplicating large payloads, and read the records back."""
    files = warc.write_warc(
        read_table(spark, data_dir, "pages"), scratch_folder(spark, "warc")
    )
    records = checkpoint(
        warc.read_warc(files, payloads=False).drop("headers", "payload")
    )

    def extract_page_id(record_id_col: str) -> Column:
        return F.regexp_extract(record_id_col, r":(-?\d+)>$", 1).try_cast("long")

    return warc.resolve_revisits(records).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "fault",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, training on 75% of the documents."""
    docs = _read_documents(spark, data_dir, "lang").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    profiles = language.train_language_profiles(docs.where("NOT held_out"))
    return language.identify_languages(docs, profiles).select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        _format_spans(F.col("spans"), "lang").alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document: direct identifiers and terms that would disclose one."""
    sanitised = sanitisation.sanitise(_read_documents(spark, data_dir))
    return _build_span_report(
        sanitised, "spans", [finder.kind for finder in IDENTIFIER_FINDERS]
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model trained on 90% of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _assign_fold(10) == 0
    model = class_model.train_class_model(docs.where(~held_out))
    return class_model.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the quality of each document using rules learned from the labelled documents."""
    docs = _read_documents(spark, data_dir)
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    classified = quality.classify_quality(docs, rules)
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.where("vec_id % 50 = 0"), k=5
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, including credential parts that appear together."""
    scanned = credentials.scan_secrets(_read_documents(spark, data_dir))
    return _build_span_report(
        scanned, "findings", list(credentials.HIGH_CONFIDENCE_KINDS)
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode_and_decode(
        _read_documents(spark, data_dir), model_path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first member of its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        _read_documents(spark, data_dir), 3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = packing.chunk_documents(_read_documents(spark, data_dir), tokenizer_path)
    return packing.pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, defaulting to the local `$TOKENIZER_DIR`."""
    return f"{folder or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _format_spans(spans: Column, label_field: str = "kind") -> Column:
    """Format spans as a comma-separated string of `label:start:end` entries."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _build_span_report(df: DataFrame, spans_col: str, kinds: list[str]) -> DataFrame:
    """Return per-document span counts for each of `kinds`, a digest of those spans, and all spans."""

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*selected_kinds))

    return df.select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        _format_spans(F.col(spans_col)).alias("spans"),
    )
