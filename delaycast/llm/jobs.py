"""The text operators applied to the tables of a data folder.

Each job takes the session and the folder and returns one row per document or
page, with digests of what the operator made where that is long.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm import bpe, decontamination, html_text, line_quality, private_data, quality_rules, repeated_text, simhash, url_filter, warc
from delaycast.storage import new_job_dir

VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = [
    url_filter.Rule("com", "/", True),
    url_filter.Rule("example.com", "/en/", False),
    url_filter.Rule("www.example.com", "/en/", True),
    url_filter.Rule("net", "/es/", False),
    url_filter.Rule("net", "/fr/", False),
]
# Line-model score from which on a document counts as good.
LEAST_SCORE = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sha256(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", html_text.main_text_column("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when long strings that occur earlier are removed."""
    kept = repeated_text.without_repeats(_table(spark, data_dir, "documents"))
    return kept.withColumn("kept_sha256", _sha256(F.col("kept"))).drop("kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as a web archive written from the table gives it back."""
    path = new_job_dir(spark, "warc")
    warc.write_warc(_table(spark, data_dir, "pages"), path)
    records = warc.read_warc(spark, path)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"^<urn:page:(.*)>$", 1).try_cast("long")

    stored = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("http_length")).cast("long").alias("payload_bytes"),
        F.when(stored, warc.base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the exact formats, their digest, and all spans."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = private_data.fit_span_model(documents)
    found = documents.select("doc_id", private_data.spans_column(spark, F.col("text"), model).alias("spans"))
    exact = F.filter("spans", lambda span: span["exact"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(exact, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, private_data.KINDS), _sha256(listed(exact)).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document from a model that never sees a fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = line_quality.fit_line_model(documents, _table(spark, data_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", "text").select(
        "doc_id", held_out.alias("held_out"), line_quality.quality_column(spark, F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def token_digests(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of every document."""
    tokenizer = bpe.Tokenizer(spark, vocabulary or default_vocabulary())
    encoded = _table(spark, data_dir, "documents").select("doc_id", tokenizer.round_trip(F.col("text")).alias("coded"))
    return encoded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        _sha256(F.col("coded.ids")).alias("ids_sha256"),
        _sha256(F.col("coded.text")).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.with_quality(_table(spark, data_dir, "documents"), "quality")
    return judged.select("doc_id", "quality.*")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in benchmark passages, and the items they come from."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_contamination(documents, _table(spark, data_dir, "benchmark"), "found")
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        _sha256(F.array_join("found.items", ",")).alias("items_sha256"),
        "found.contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    return url_filter.judged_urls(_table(spark, data_dir, "pages"), URL_RULES)
