"""Clean a document table for language-model training, stage by stage.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns a DataFrame; ``run`` writes each result as Parquet in the
shared folder and reads it back for the next stage.  All stages but the last
return the columns of the documents they got; the last returns tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm import bpe, decontamination, jobs, private_data, quality_rules, simhash
from delaycast.storage import materialize


def _new_column() -> str:
    """A column name that no table has."""
    return f"stage_{uuid.uuid4().hex}"


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    quality = _new_column()
    return quality_rules.with_quality(docs, quality).where(f"{quality}.kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first_of_groups(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that hold no benchmark passage of weight."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    overlap = _new_column()
    found = decontamination.with_contamination(docs, benchmark, overlap)
    return found.where(f"NOT {overlap}.contaminated").select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    model = private_data.fit_span_model(docs)
    spans = _new_column()
    found = docs.withColumn(spans, private_data.spans_column(spark, F.col("text"), model))
    redacted = found.withColumn("text", private_data.redacted(F.col("text"), F.col(spans)))
    counted = redacted.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))
    return counted.select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    tokenizer = bpe.Tokenizer(spark, jobs.default_vocabulary())
    encoded = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    encoded = encoded.withColumn("coded", tokenizer.round_trip(F.col("text")))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.col("coded.ids").alias("token_ids"),
        (F.col("coded.text") == F.col("text")).alias("lossless"),
    )


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated_documents),
    ("private data", redact_private_data),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
