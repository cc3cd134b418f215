"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every job has the signature ``job(spark, base_dir)``. Digest columns sum up long results, so that
two runs can be compared without their texts. Tokenizer files come from the folder named by the
environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    byte_pair,
    decontamination,
    language,
    near_duplicates,
    page_text,
    pseudonyms,
    quality,
    secrets,
    token_files,
    toxicity,
    vector_search,
)
from tidewater.llm.storage import save_table
from tidewater.session import read_table


def _held_out(parts: int, part: int) -> Column:
    """Documents kept out of training: those whose id's CRC-32 leaves ``part`` modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document by rules learned from the labelled ones: ``doc_id,
    held_out, score, predicted`` (1 from a score of 0.7)."""
    documents, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    held = _held_out(4, 2)
    model = quality.fit_quality(documents.where(~held), labels.where(~held))
    scored = quality.score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held.alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPT_SCORE).cast("int").alias("predicted"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles: ``doc_id, n_shingles,
    component_id, kept``."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), 4)


def document_benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of 13 words in each document: ``doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated``."""
    found = decontamination.benchmark_overlap(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        "contaminated")


def document_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document by profiles learned from the others' ``lang``: ``doc_id,
    held_out, lang_pred, score``."""
    documents = read_table(spark, base_dir, "documents")
    held = _held_out(5, 0)
    prototypes = language.fit_prototypes(documents.where(~held))
    return language.predict_language(documents, prototypes).select(
        "doc_id", held.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: ``doc_id, n_assign, n_access, n_hex, base_sha256, spans``, a
    span being written kind:start:end. The digest is over the fixed patterns' spans."""
    documents = read_table(spark, base_dir, "documents")
    model = secrets.fit_randomness(secrets.training_strings(documents))

    def written(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "random")
    return secrets.find_secrets(documents, model).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest integer inner products of every fiftieth vector with all others:
    ``query_id, rank, vec_id, score``."""
    vectors = vector_search.integer_vectors(read_table(spark, base_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), 5)


def document_pseudonyms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with personal numbers, dates and mailboxes replaced: ``doc_id, text,
    n_replaced, replaced`` (counts by kind). The key is the session setting
    ``spark.tidewater.pseudonym.key``; set your own in production."""
    key = spark.conf.get("spark.tidewater.pseudonym.key", "not a secret: set your own key")
    replaced = pseudonyms.replace_personal_data(
        read_table(spark, base_dir, "documents").select("doc_id", "text"), key.encode())
    total = F.aggregate(F.map_values("replaced"), F.lit(0).cast("long"), lambda a, b: a + b)
    return replaced.select("doc_id", "text", total.alias("n_replaced"), "replaced")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids to seekable files and read them back: ``doc_id, start,
    n_tokens, ids_crc32``."""
    files = token_files.write_token_files(read_table(spark, base_dir, "documents"),
                                          _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(files, crc=True)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page: ``page_id, url, text, n_chars``."""
    return page_text.extract_text(read_table(spark, base_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_byte_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document and decode it again: ``doc_id, n_tokens, ids_sha256,
    decoded_sha256``."""
    path = _tokenizer("byte_bpe_50k.json")
    encoded = byte_pair.encode_documents(read_table(spark, base_dir, "documents"), path)
    return byte_pair.decode_documents(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a document is toxic, by its nearest labelled examples: ``doc_id,
    held_out, score, predicted`` (1 from a score of 0.7)."""
    documents, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    held = _held_out(3, 1)
    examples = toxicity.labelled_examples(documents.where(~held), labels.where(~held))
    terms = toxicity.significant_terms(examples)
    found = save_table(toxicity.known_terms(documents.select("doc_id", "text"), terms), "known-terms")
    model = toxicity.fit_toxicity(examples, terms, found)
    return toxicity.score_toxicity(found, model).select(
        "doc_id", held.alias("held_out"), "score",
        (F.col("score") >= toxicity.ACCEPT_SCORE).cast("int").alias("predicted"))
