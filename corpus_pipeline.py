"""From raw documents to token ids for training: drop toxic text, repeats and benchmark leaks, then tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory containing the labels and
benchmark tables. Every stage except the last returns exactly the `documents` columns. Rows with a null doc_id
are dropped, and the rest are deduplicated by doc_id, keeping the greatest row. Documents are not dropped for
having null or empty text, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.decontamination import find_benchmark_hits
from tillhouse.llm.frames import (
    Workspace,
    broadcast_if_small,
    deduplicate_by_key,
    stored,
)
from tillhouse.llm.line_dedup import remove_lines, find_repeated_lines
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.queries import TOKENIZER
from tillhouse.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from tillhouse.llm.tokenizing import get_tokenizer_path
from tillhouse.llm.toxicity import train_toxicity
from tillhouse.runtime import discarding_intermediates
from tillhouse.session import build_session

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labelled documents and drop all documents predicted to be toxic."""
    docs = _prepare_stage_input(docs)
    model = train_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return _exclude_documents(docs, model.score(docs).filter("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, recompute n_chars, and drop documents that lose all their words."""
    docs = _prepare_stage_input(docs)
    is_changed = F.col("n_removed") > 0
    cleaned = remove_lines(docs, find_repeated_lines(docs)).filter(
        ~is_changed | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest doc_id in each near-duplicate group (Jaccard similarity >= 0.8 on 5-word shingles)."""
    docs = _prepare_stage_input(docs)
    return _exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words=5, threshold=0.8).filter("NOT kept"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words."""
    docs = _prepare_stage_input(docs)
    return _exclude_documents(
        docs,
        find_benchmark_hits(docs, read_corpus_table(spark, sf_dir, "benchmark")).filter(
            "contaminated"
        ),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return doc_id, n_tokens, ids (little-endian 32-bit), and SHA-256 digests of the ids and decoded text."""
    encoded = encode_documents(
        _prepare_stage_input(docs), get_tokenizer_path(TOKENIZER), with_decoded=True
    )
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage reads the previous stage's checkpointed output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def _prepare_stage_input(docs: DataFrame) -> DataFrame:
    """Select the document columns, deduplicate by doc_id, and default the Arrow batch size to 2 MB.

    Batches are kept small because Python workers are reused across stages and retain their memory.
    """
    spark = docs.sparkSession
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, "2m")
    )
    return deduplicate_by_key(docs.select(*DOCUMENT_COLUMNS), "doc_id")


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(
        broadcast_if_small(stored(rejected.select("doc_id"))), "doc_id", "left_anti"
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new Parquet folder for the token ids")
    args = parser.parse_args()
    with discarding_intermediates():
        run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
