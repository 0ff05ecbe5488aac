"""Helpers for reading a corpus and for deduplicating and filtering its documents by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    filter_not_null,
)
from countinghouse.sources.scratch import materialize_and_count
from countinghouse.sources.storage import escape_glob


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by `doc_id`, keeping the row whose text sorts last.

    Checks for duplicate ids first to avoid shuffling the text when there are none.
    """
    documents = filter_not_null(documents, "doc_id")
    if not documents.groupBy("doc_id").count().filter(F.col("count") > 1).count():
        return documents
    max_text_row = F.max_by(F.struct("*"), F.struct("text", F.to_json(F.struct("*"))))
    return documents.groupBy("doc_id").agg(max_text_row.alias("row")).select("row.*")


def select_document_texts(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document, with `doc_id` cast to long and a non-null `text`."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_doc_id(
        documents.select(F.col("doc_id").cast("long"), text, *extra_columns)
    )


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `exclusions`, preserving all columns."""
    ids = broadcast_if_small(
        *materialize_and_count(exclusions.select("doc_id"), "unwanted")
    )
    deduplicated = deduplicate_by_doc_id(documents).select(
        "doc_id", F.struct("*").alias("row")
    )
    return lookup_join(deduplicated, ids, ["doc_id"], "left_anti").select("row.*")
