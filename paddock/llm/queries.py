"""Thin jobs over the ``documents`` and ``embeddings`` tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import cutting_stock, filter_audit, fingerprints, near_duplicates, packing, personal_data, repeated_text, token_files, tokens, toxicity, vector_search
from paddock.session import checkpoint_dir, new_run_id

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return tokens.token_round_trip(table(spark, folder, "documents"), BYTE_VOCABULARY)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token shards and return where each document stands in them, read back from the files."""
    path = f"{checkpoint_dir(spark)}/token-shards-{new_run_id()}"
    token_files.write_token_shards(table(spark, folder, "documents"), path, BYTE_VOCABULARY)
    return token_files.document_spans(spark, path)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that stand anywhere else."""
    return repeated_text.repeated_text_report(table(spark, folder, "documents"), length=400)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicate_components(table(spark, folder, "documents"), words=4, percent=80)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens."""
    return packing.packed_documents(table(spark, folder, "documents"), WORD_VOCABULARY)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=5)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document."""
    documents = table(spark, folder, "documents")
    return personal_data.find_personal_data(documents, personal_data.fit_span_classifier(documents))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out ones."""
    documents, unseen = table(spark, folder, "documents"), toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels").filter(~unseen))
    scored = toxicity.add_toxicity(documents.select("doc_id", "text"), model, score_column="score")
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.edit_resistance(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token numbers of every document, and which exceed a context of 1024."""
    return tokens.count_tokens(table(spark, folder, "documents"), BYTE_VOCABULARY)


def unpadded_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in full sequences of 2048 tokens."""
    return cutting_stock.pack_without_padding(table(spark, folder, "documents"), WORD_VOCABULARY)


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What every order of five text filters would remove from each source."""
    return filter_audit.filter_interactions(table(spark, folder, "documents"), table(spark, folder, "labels"))
