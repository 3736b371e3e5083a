"""Small corpora. Every word, label and credential in them is made up for the tests."""

from pathlib import Path
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import make_df

SYLLABLES = "ba be bi da do du fa fe ga go ka ke la li lo ma me mi na no pa pe ra ri ro sa se ta ti tu va ve".split()
SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string",
    "embeddings": "vec_id long, embedding array<float>",
}


def random_words(count: int, seed: int) -> list[str]:
    rng = Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(count: int, seed: int) -> str:
    return " ".join(random_words(count, seed))


def make_documents(spark: SparkSession, texts: list) -> DataFrame:
    """Build a documents DataFrame from (id, text) pairs or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, rows, SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns containing their own names, to check that an operator neither reads nor drops them."""
    return df.withColumns({name: F.lit(name) for name in names})


def write_corpus(spark: SparkSession, data_dir: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
