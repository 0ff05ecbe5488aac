"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the previous stage's output and the input table directory. Results are written to
the shared checkpoint directory, so losing an executor never forces an earlier stage to rerun.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.llm.decontamination import drop_contaminated
from countinghouse.llm.documents import read_corpus_table
from countinghouse.llm.pii import redact_personal_data
from countinghouse.llm.quality import drop_low_quality
from countinghouse.llm.queries import build_packed_sequences, build_packing_plan
from countinghouse.llm.simhash import drop_near_duplicates
from countinghouse.sources.scratch import discard, materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outside their language's perplexity range.

    Null and empty texts count as short. This and all later stages drop rows with a null ID, treat
    rows with the same ID as one document, and pass other columns through regardless of name.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate group. All texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table. Keep null and empty texts."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Rows with null text are unchanged."""
    n_chars = F.coalesce(F.length("text"), "n_chars").cast(
        docs.schema["n_chars"].dataType
    )
    return redact_personal_data(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document to a training sequence. A null or empty text occupies one token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the packing plan."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_training_data(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the cleaned `documents` and packed `sequences` tables to `output_dir`.

    Existing tables are never overwritten: writing to one raises an error.
    """
    cleaned_docs = _apply_stages(STAGES[:-1], spark, sf_dir)
    cleaned_docs.write.parquet(f"{output_dir}/documents.parquet")
    build_packed_sequences(cleaned_docs).write.parquet(
        f"{output_dir}/sequences.parquet"
    )
    discard(cleaned_docs)


def _apply_stages(
    stages: list[tuple[str, Stage]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir)
    previous_checkpoints = []
    for name, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
        discard(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs
