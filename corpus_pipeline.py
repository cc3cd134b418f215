"""From raw documents to token ids for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before has kept, and the
folder with the labels and benchmark tables. Between stages the documents are written as Parquet,
so a stage never repeats the work of those before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import byte_pair, decontamination, near_duplicates, quality, secrets
from tidewater.llm.storage import save_table
from tidewater.session import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return (quality.score_quality(docs, model, "_quality")
            .where(F.col("_quality") >= quality.ACCEPT_SCORE).select(*docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the text; no document is dropped."""
    model = secrets.fit_randomness(secrets.training_strings(docs))
    masked = secrets.mask_secrets(docs, model)
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, ids, text)``: token ids and the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoded = byte_pair.encode_documents(docs, path)
    return byte_pair.decode_documents(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("secrets", mask_secrets),
    ("byte_pairs", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
