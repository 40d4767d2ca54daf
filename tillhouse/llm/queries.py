"""Queries that run each corpus operator on full tables with production settings. Each takes (spark, folder).

When an operator outputs texts or ids, its query returns their digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.decontamination import measure_contamination
from tillhouse.llm.line_dedup import dedup_lines
from tillhouse.llm.lm_scoring import score_documents
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.permutation_index import PermutationIndex
from tillhouse.llm.substring_dedup import dedup_substrings
from tillhouse.llm.tables import read_corpus_table
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenizing import get_tokenizer_path
from tillhouse.llm.toxicity import train_toxicity
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from tillhouse.runtime import scratch_folder

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 4-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, folder, "documents"), shingle_words=4, threshold=0.8
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines from each document whose token similarity to an earlier line is at least 0.8."""
    return dedup_lines(read_corpus_table(spark, folder, "documents"), threshold=0.8)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for every 20th vector id."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, folder, "documents"),
        output_dir,
        get_tokenizer_path(TOKENIZER),
        END_OF_DOCUMENT,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained on four of five folds."""
    return score_documents(
        read_corpus_table(spark, folder, "documents"), held_out=_assign_fold() == 1
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability from a classifier trained on the labels of four of five folds."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    scored = train_toxicity(docs, labels.filter(_assign_fold() != 0)).score(docs)
    return scored.select(
        "doc_id", (_assign_fold() == 0).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to templates learned from the rules' decisions."""
    return filter_urls(read_corpus_table(spark, folder, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and report a count and digest of the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_columns = F.size("item_ids").cast("bigint").alias("n_items"), F.sha2(
        item_ids_csv, 256
    ).alias("items_sha256")
    return measure_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by previously seen 100-byte substrings, and report a digest of the rest."""
    return dedup_substrings(
        read_corpus_table(spark, folder, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, folder, "documents")
    encoded = encode_documents(docs, get_tokenizer_path(TOKENIZER), with_decoded=True)
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def _assign_fold() -> Column:
    """Deterministically assign each document to one of five folds by hashing its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5
