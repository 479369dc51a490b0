"""Queries that run each operator on a full dataset in a directory, using production settings."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
)

from tillstream.llm.decontamination import find_test_items
from tillstream.llm.frames import stage
from tillstream.llm.html_extraction import extract_main_text
from tillstream.llm.jaccard_join import cluster_by_jaccard
from tillstream.llm.sentence_pieces import encode_documents
from tillstream.llm.substring_dedup import remove_repeated_passages
from tillstream.llm.token_counts import count_tokens
from tillstream.llm.top_k import quantize, top_inner_products
from tillstream.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillstream.llm.url_filter import apply_rules, fit_url_model, classify_urls
from tillstream.llm.warc import payload_digest, read_warc, write_warc
from tillstream.storage.scratch import create_scratch_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
QUERY_STRIDE = 50
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model, excluding the labels of the 20% holdout set."""
    train_labels = table(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_toxicity(table(spark, data_dir, "documents"), train_labels)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_by_jaccard(table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and compute its length in characters."""
    texts = extract_main_text(table(spark, data_dir, "pages"))
    length = F.length("text").cast("bigint").alias("n_chars")
    return texts.select("page_id", "url", "text", length, "n_template_blocks")


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product for every 50th embedding."""
    vectors = quantize(table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, k=5
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's payload metadata."""
    archive_dir = f"{create_scratch_folder(spark, 'warc')}/archives"
    write_warc(table(spark, data_dir, "pages"), archive_dir)
    records = stage(
        read_warc(spark, archive_dir).select(
            "record_type",
            expr("bigint(fields['page-id']) AS page_id"),
            expr(
                "coalesce(fields['warc-refers-to'], fields['warc-record-id']) AS stored_in"
            ),
            octet_length("payload").cast("bigint").alias("payload_bytes"),
            payload_digest("payload").alias("payload_digest"),
        )
    ).rows
    payloads = records.filter("record_type = 'response'").selectExpr(
        "stored_in", "payload_bytes", "payload_digest", "page_id AS response_id"
    )
    pages = records.drop("payload_bytes", "payload_digest").join(
        payloads, "stored_in", "left"
    )
    refers_to = "if(record_type = 'revisit', response_id, NULL) AS refers_to"
    return pages.selectExpr(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(table(spark, data_dir, "documents")).fillna(
        {"text": ""}
    )
    words = regexp_extract_all("text", lit(r"[^\x20\x09-\x0D]+"), 0)
    return deduplicated.withColumn("words", words).selectExpr(
        "doc_id",
        "size(words) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(words, ' '), 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it is in the holdout set."""
    scores = score_toxicity(
        table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scores.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label page URLs with `URL_RULES`, then train a tree model on those labels to classify the rest."""
    rules = spark.createDataFrame(
        pa.table([*zip(*URL_RULES)], ["host", "path", "verdict"])
    )
    rule_verdicts = stage(apply_rules(table(spark, data_dir, "pages"), rules)).rows
    return classify_urls(
        rule_verdicts,
        fit_url_model(rule_verdicts.selectExpr("url", "verdict = 'block' AS blocked")),
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    return encode_documents(
        table(spark, data_dir, "documents"), get_tokenizer_path(PIECE_MODEL_FILE)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items that contaminate each document and the minimum match distance."""
    docs = table(spark, data_dir, "documents")
    matches = find_test_items(docs, table(spark, data_dir, "benchmark"))
    leaks = matches.groupBy("doc_id").agg(
        sort_array(collect_list("item_id")).alias("item_ids"),
        F.min("distance").alias("distance"),
    )
    return (
        docs.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "distance IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "distance",
        )
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed `TOKEN_LIMIT`."""
    counts = count_tokens(
        table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_BPE_FILE)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
