"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

WORD_PATTERN = re.compile(r"[^ \t-\r]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "  leading and trailing  ",
    "a\nb\r\nc\n\n\nd \n e",
    "no\u00a0break\u2003em\u3000wide\x85next \u00a0x \u2028 y\x1c z",
    "12345 ... !!! 6.7",
    "İstanbul ΟΔΟΣ Straße ǅ ÀB",
    "😀 e\u0301 𝒳 \x00 \ufffd ▁mark ▁ ▁▁",
    "日本語のテキストには空白がない。",
    "it's they'll I'M 's <|endoftext|> x\n\n<|endoftext|><s></s><unk><0x41>",
    "same same same same same same",
    "x" * 20_000,
    " " * 300 + "far",
]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(
    seed: int, num_words: int, syllables: str = "ka to mi ru sen lo pa di ne vor"
) -> str:
    """Generate text from words made of random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return make_df(spark, "doc_id LONG, text STRING", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map-typed columns with the given names and names that may collide with join internals."""
    conflicting_names = (*names, "row", "key", "count", "_salt", "odd.name")
    return df.select(
        "*",
        *(F.create_map(F.lit(1), F.lit(2)).alias(name) for name in conflicting_names),
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_sample_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
