"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it passes
on.  ``run`` writes every stage's result as Parquet in the shared folder and
reads it back for the next, so a lost executor never costs more than the stage
it is lost in.

    spark-submit corpus_pipeline.py /data/corpus
"""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm import byte_bpe, language_id, mixing, secrets, simhash
from monthcast.llm.common import DOCUMENT_COLUMNS, read_documents, ready
from monthcast.session import shared_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are far from every language the labels know, and those without a letter.

    Without any labelled text no language is known, and every document passes.
    """
    ready(spark)
    model = language_id.fit(docs)
    if model is None:
        return docs.select(*DOCUMENT_COLUMNS)
    found = language_id.identify(F.col("text"), model)
    return docs.withColumn("_own", found).where(~F.col("_own.rejected")).select(*DOCUMENT_COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies, and one of rows that repeat."""
    ready(spark)
    others = simhash.group(docs.select("doc_id", "text")).where("doc_id != component_id").select("doc_id")
    kept = docs.join(others, "doc_id", "left_anti").select(*DOCUMENT_COLUMNS)
    # Only ids that occur twice are compared as whole rows, so other texts are not shuffled.
    twice = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    return kept.join(twice, "doc_id", "left_anti").union(kept.join(twice, "doc_id", "left_semi").dropDuplicates()).select(*DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret by a mask; every document stays."""
    ready(spark)
    found = docs.withColumn("_spans", secrets.find_secrets(F.col("text"), secrets.fit(docs)))
    masked = found.withColumn("text", secrets.redact(F.col("text"), F.col("_spans")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and sample the documents so that each source has its share of the mix."""
    mixed = mixing.mix(docs.select(*DOCUMENT_COLUMNS))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids with the character each begins at; ``intact`` says that decoding gives the text back."""
    ready(spark)
    ranks = byte_bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = docs.withColumn("_tokens", byte_bpe.round_trip(F.col("text"), ranks))
    return tokens.select("doc_id", "lang", "source", "_tokens.*")


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` in ``data_dir`` and return the tokens."""
    folder = f"{shared_root(spark)}/monthcast/corpus/{uuid.uuid4().hex}"
    docs = read_documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("lang").count().show()
