"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, works on all documents that the stages
before it kept, and returns a DataFrame. ``run`` stores each result as Parquet in the
shared folder and reads it again for the next stage, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.llm import decontaminate, packing, personal_data, simhash, toxicity
from recaudo.llm.tokens import tokenizer_file
from recaudo.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, as learned from the labels table."""
    model = toxicity.fit(docs, spark.read.parquet(f"{root}/labels.parquet"))
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    return toxicity.score_documents(rows, model).where("score < 0.5").select("row.*")


def with_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``key``, a number of its own for each row, and ``row``, the row itself.

    Ids may be missing or repeated, so stages decide by this key. It is stored, as
    Spark may number rows anew each time it reads them.
    """
    path = f"{run_folder(spark, 'keyed')}/rows"
    return stored(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")), path)


def stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def without(spark: SparkSession, keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``keyed`` whose ``key`` isn't in ``keys``. These are stored first: Spark then
    knows their size, and as long as they are few, it sends them out and moves no text."""
    gone = stored(keys.select("key").distinct(), f"{run_folder(spark, 'gone')}/keys")
    return keyed.join(gone, "key", "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, if any has one."""
    keyed = with_keys(spark, docs)
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "row.text"))
    ids = keyed.select("key", F.col("row.doc_id").alias("own_id"))
    first = F.min(F.struct(F.col("own_id").isNull(), "own_id", "key"))["key"]
    members = stored(groups.join(ids, F.col("doc_id") == F.col("key")).select("component_id", "own_id", "key"),
                     f"{run_folder(spark, 'groups')}/members")
    kept = members.groupBy("component_id").agg(first.alias("key")).select("key")
    return without(spark, keyed, members.join(kept, "key", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, unless common words explain it."""
    keyed = with_keys(spark, docs)
    texts = keyed.select(F.col("key").alias("doc_id"), "row.text")
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    found = stored(decontaminate.benchmark_passages(texts, benchmark), f"{run_folder(spark, 'found')}/passages")
    evident = decontaminate.beyond_chance(found, texts, benchmark)
    return without(spark, keyed, evident.select(F.col("doc_id").alias("key")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in texts, and count their characters anew."""
    redacted = personal_data.redact(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents' tokens to training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table below ``root``; returns the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
