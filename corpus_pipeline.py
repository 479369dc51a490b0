"""Convert raw documents to token ids: filter toxicity, deduplicate, decontaminate and tokenize.

Every stage takes the Spark session, the previous stage's output and the dataset directory. All but
the last return only `DOCUMENT_COLUMNS`. Null and empty texts are treated as clean and retained,
long texts are never truncated, and empty input produces empty output. The two deduplication
stages drop rows with a null id and keep one row per id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.llm.decontamination import drop_contaminated_docs
from tillstream.llm.frames import prepare_skew_join_side, deduplicate_by_key
from tillstream.llm.jaccard_join import cluster_by_jaccard
from tillstream.llm.queries import (
    PIECE_MODEL_FILE,
    table,
    get_tokenizer_path,
    train_toxicity_model,
)
from tillstream.llm.sentence_pieces import encode_documents
from tillstream.llm.substring_dedup import remove_repeated_passages
from tillstream.llm.toxicity import CUTOFF
from tillstream.session import build_session
from tillstream.storage.scratch import create_scratch_folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in `sf_dir`."""
    score = train_toxicity_model(spark, sf_dir).score(spark, "text")
    return docs.select(*DOCUMENT_COLUMNS).filter(score < CUTOFF)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    duplicate_ids = (
        cluster_by_jaccard(docs).filter("doc_id != component_id").select("doc_id")
    )
    return deduplicate_by_key(docs, *DOCUMENT_COLUMNS).join(
        prepare_skew_join_side(duplicate_ids), "doc_id", "left_anti"
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, and drop documents emptied as a result."""
    return (
        remove_repeated_passages(docs, carry=DOCUMENT_COLUMNS[2:])
        .filter("n_removed = 0 OR text != ''")
        .withColumn("n_chars", expr("if(n_removed = 0, n_chars, length(text))"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return drop_contaminated_docs(
        docs.select(*DOCUMENT_COLUMNS), table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents with SentencePiece, returning `ids`, `n_tokens` and a `round_trip` flag."""
    return encode_documents(docs, get_tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each to shared scratch storage.

    A stage's intermediate data is released as soon as its output is written.
    """
    docs = table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_path = f"{create_scratch_folder(spark, stage_name)}/kept"
        with scratch_scope():
            output_df = stage_fn(spark, docs, sf_dir)
            output_df.write.parquet(output_path)
        docs = spark.read.schema(output_df.schema).parquet(output_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds the datasets"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
