"""Token counts of documents, kept in a cache by content."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm.batches import map_batches, whole_text
from recaudo.llm.tokens import encoder, tokenizer_file
from recaudo.session import run_folder

#: Tokens that a document may have before it counts as over the limit.
LIMIT = 1024

CACHE = "tokenizer string, digest binary, n_tokens long"


def content_digest(text: Column) -> Column:
    """Names a text by its bytes. Any change of letters could change its tokens, so
    the only thing made equal is a missing and an empty text."""
    return F.unhex(F.sha2(text, 256))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Tokens of every document, encoding only texts that the cache doesn't know.

    ``cache`` is the path of a Parquet table, made on first use and appended to:
    tokenizer version (a digest of the vocabulary file), content digest, tokens.
    Returns ``doc_id``, ``n_bytes`` and ``n_tokens``, a row for each row of ``docs``.

    A null text counts as empty. Repeated texts are encoded once, however many
    there are: copies are folded before the shuffle. Other columns are ignored.
    Two runs at once may both store a text; either row is as good.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)
    texts = docs.select(F.col("doc_id"), whole_text().alias("text")).withColumn(
        "digest", content_digest(F.col("text")))
    # Digests alone tell what is missing. Their list is stored, so that Spark knows its size: a short
    # one is sent to the texts and most of these stay where they are.
    path = f"{run_folder(spark, 'uncounted')}/digests"
    texts.select("digest").distinct().join(_known(spark, cache, version), "digest", "left_anti").write.parquet(path)
    missing = (texts.groupBy("digest").agg(F.max("text").alias("text"))
               .join(spark.read.parquet(path), "digest", "left_semi"))

    def count(batch):
        return {"tokenizer": [version] * batch.num_rows, "digest": batch["digest"],
                "n_tokens": encoder(tokenizer).count(batch["text"].to_pylist())}

    map_batches(missing, count, CACHE).write.mode("append").parquet(cache)
    sizes = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(_known(spark, cache, version), "digest").select("doc_id", "n_bytes", "n_tokens")


def _known(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version, one row per digest."""
    stored = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the whole documents table, with a cache that starts empty."""
    counts = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file(),
                          run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
