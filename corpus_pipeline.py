"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage.
Every stage except the last preserves its input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarebook.llm import language, packing, quality, sanitisation, simhash
from tarebook.llm.queries import BYTE_TOKENIZER, resolve_tokenizer_path
from tarebook.session import scratch_folder
from tarebook.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents using quality rules learned from the `labels` table.

    Null, empty, very short and highly repetitive texts are dropped even if there are no labels.
    """
    rules = quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    return quality.filter_by_quality(docs, rules)


def filter_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the `lang` column.

    Classification uses only the text, so a document's own `lang` may be null. Texts without
    letters are dropped. If there are no `lang` labels to train on, all documents are dropped.
    """
    return language.filter_by_language(docs, language.train_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest `doc_id` in each group.

    Null and empty texts form a single group, and identical rows are kept only once.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that disclose them, without dropping any rows.

    `n_chars` is recomputed from the sanitised text and is null when the text is null.
    """
    return sanitisation.replace_with_sanitised_text(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and chunk documents, assigning each chunk a position in a 2,048-token sequence.

    Use `packing.assemble_sequences` to concatenate the chunks. A null or empty text produces
    only the end token.
    """
    chunks = packing.chunk_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    columns = (
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "ids",
    )
    return packing.pack_pieces(chunks.selectExpr(*columns))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("near_dedup", drop_near_duplicates),
    ("pii", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to shared scratch storage."""
    docs = read_table(spark, data_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
