"""Read tables from a corpus folder. Each table is a Parquet file or directory named NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table by name: documents, labels (doc_id, toxic), benchmark (item_id, text), pages or embeddings."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
