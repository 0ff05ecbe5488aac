"""Report queries that run each operator on a directory of tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.llm.decontamination import flag_contamination
from countinghouse.llm.documents import read_corpus_table
from countinghouse.llm.html_extraction import extract_main_text
from countinghouse.llm.licenses import scan_licenses
from countinghouse.llm.packing import (
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
)
from countinghouse.llm.pii import find_personal_data
from countinghouse.llm.pii_kinds import PII_KINDS
from countinghouse.llm.quality import assess_quality
from countinghouse.llm.simhash import group_near_duplicates
from countinghouse.llm.substring_dedup import remove_copied_passages
from countinghouse.llm.suffix_dedup import remove_repeated_bytes
from countinghouse.llm.token_files import read_token_files, write_token_files
from countinghouse.llm.tokens import tokenizer_path
from countinghouse.sources.scratch import materialize, new_scratch_path

SEQUENCE_TOKENS = 2048


def extract_page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which licenses each document mentions, and where."""
    scanned = scan_licenses(read_corpus_table(spark, sf_dir))
    label_columns = {
        name: F.array_join(name, ",") for name in ("base_labels", "labels")
    }
    return scanned.withColumns(label_columns).drop("matches")


def copied_passage_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's removed word count and a hash of the remaining text.

    Passages of at least 50 words are removed if they also occur in an earlier document.
    """
    normalized_text = F.trim(F.regexp_replace("text", r"\s(?:\s++|(?<! ))", " "))
    return remove_copied_passages(
        read_corpus_table(spark, sf_dir), min_words=50
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def contamination_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains an exact or edited copy of a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return flag_contamination(read_corpus_table(spark, sf_dir), benchmark)


def token_file_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to encoded token files, read them back, and checksum each document."""
    output_dir = new_scratch_path(spark, "token-files")
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    write_token_files(read_corpus_table(spark, sf_dir), output_dir, tokenizer, end_id=2)
    return _with_checksum(read_token_files(spark, output_dir))


def packing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    return build_packing_plan(read_corpus_table(spark, sf_dir))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each piece's position and checksum, for sequences of `SEQUENCE_TOKENS` tokens."""
    return pack_pieces(
        _with_checksum(_build_training_pieces(documents)), SEQUENCE_TOKENS
    )


def build_packed_sequences(documents: DataFrame) -> DataFrame:
    """Build the training sequences described by `build_packing_plan`, with their token ids."""
    pieces = materialize(_build_training_pieces(documents), "token-pieces")
    return assemble_sequences(pieces, pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the filter."""
    return assess_quality(read_corpus_table(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_perplexity",
        "lower_band",
        "upper_band",
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's span count per base PII type, a hash of those spans, and all spans."""

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter("base.kind", lambda name: name == kind)).cast("long")

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return (
        find_personal_data(read_corpus_table(spark, sf_dir))
        .withColumn("base", F.filter("spans", lambda span: span["is_base"]))
        .select(
            "doc_id",
            *(
                count_base_spans(kind.name).alias(f"n_{kind.name}")
                for kind in PII_KINDS
                if kind.is_base
            ),
            F.sha2(format_spans("base"), 256).alias("base_sha256"),
            format_spans("spans").alias("spans"),
        )
    )


def repeated_bytes_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's removed byte count and a hash of the remaining bytes.

    Substrings of at least 200 bytes are removed if they occur more than once.
    """
    return remove_repeated_bytes(
        read_corpus_table(spark, sf_dir), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    documents = read_corpus_table(spark, sf_dir)
    groups = group_near_duplicates(documents, shingle_words=4, max_distance=4)
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def _build_training_pieces(documents: DataFrame) -> DataFrame:
    tokenizer = tokenizer_path("word_bpe_49k.json")
    return tokenize_and_split(documents, tokenizer, end_id=0, capacity=SEQUENCE_TOKENS)


def _total_length(ranges_col: str) -> Column:
    return F.aggregate(
        ranges_col,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
