"""Turns raw documents into token ids for training, in stages that each build on what the last one kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.byte_bpe import encode, vocabulary_path
from strata.llm.mixing import mixed_documents
from strata.llm.near_duplicates import one_of_each
from strata.llm.secret_scan import find_secrets
from strata.llm.textbytes import pass_few_texts
from strata.llm.toxicity import labelled_documents, learn_toxicity, score_toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not."""
    pass_few_texts(spark)
    model = learn_toxicity(docs, labelled_documents(spark, sf_dir, docs.select("doc_id", "text"), "toxic", 5, 0))
    return score_toxicity(docs, model).where("toxicity < 0.5").drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates."""
    pass_few_texts(spark)
    return one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of secret in place of every secret."""
    pass_few_texts(spark)
    text = F.coalesce("secrets.masked", "text")
    return find_secrets(docs).withColumns({"text": text, "n_chars": F.length(text).cast("long")}).drop("secrets")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text."""
    pass_few_texts(spark)
    return encode(docs, vocabulary_path()).select("doc_id", "source", "lang", "token_ids")


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, each written to the shared folder and read again."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
    folder = f"{folder.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
