"""Raw documents to packed training sequences, in five stages that each read the table the last one wrote.

Stages take ``(spark, docs, sf_dir)``: the documents left so far and the folder with the input tables. All but the last
return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import near_duplicates, packing, personal_data, repeated_text, toxicity
from paddock.session import save_rows

TOXIC_FROM = 0.3
#: About fifty words.
PASSAGE_BYTES = 240
VOCABULARY = "word_bpe_49k.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, takes for toxic go. Without labels all stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model, TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return near_duplicates.without_near_duplicates(docs, words=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that stand in several places are cut."""
    return repeated_text.without_repeated_text(docs, length=PASSAGE_BYTES)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data and credentials give way to their kinds in brackets."""
    return personal_data.mask_personal_data(docs, personal_data.fit_span_classifier(docs))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens."""
    return packing.packed_documents(docs, VOCABULARY)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save_rows(stage(spark, docs, sf_dir))
    return docs
