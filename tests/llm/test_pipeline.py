"""Test that each pipeline stage processes the output of the previous stage."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from countinghouse.llm.tokens import tokenizer_path
from countinghouse.sources.scratch import materialize
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_edge_case_texts,
)

BENCHMARK_ITEM = generate_text(1000, 30)


def write_tables(spark, folder, texts: dict) -> str:
    make_documents_df(spark, texts).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = spark.range(1).select(
        F.col("id").alias("item_id"), F.lit(BENCHMARK_ITEM).alias("text")
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    texts = with_edge_case_texts(generate_text(n, 400) for n in range(40))
    # The email address is synthetic test data.
    texts |= {
        1: texts[0].replace(" ", "\n"),
        2: f"{texts[2]} {BENCHMARK_ITEM}",
        3: f"{texts[3]} an@be.ci",
    }
    data_dir = write_tables(spark, tmp_path, texts)
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert docs_df.dtypes == source_df.dtypes
        stage_outputs.append(collect_by_doc_id(docs_df))
    doc_ids = set(range(40))
    assert [doc_ids ^ set(rows) for rows in stage_outputs] == [
        set(),
        {1},
        {1, 2},
        {1, 2},
    ]
    redacted = stage_outputs[3].pop(3)
    assert (
        redacted.text == f"{generate_text(3, 400)} [EMAIL]"
        and redacted.n_chars == len(redacted.text)
    )
    assert stage_outputs[3].items() <= stage_outputs[0].items()
    placements_df = corpus_pipeline.pack(spark, docs_df, data_dir)
    assert set(collect_by_doc_id(placements_df)) == doc_ids - {1, 2}


def test_returns_no_sequences_when_first_stage_drops_all_documents(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, with_edge_case_texts([]))
    assert corpus_pipeline.run(spark, data_dir).count() == 0


def test_written_sequences_match_tokenized_cleaned_documents(spark, tmp_path):
    # The email address is synthetic test data.
    texts = {n: generate_text(n, 300) for n in range(20)} | {
        20: None,
        21: f"{generate_text(21, 300)} an@be.ci",
    }
    output_dir = f"{tmp_path}/output"
    corpus_pipeline.write_training_data(
        spark, write_tables(spark, tmp_path, texts), output_dir
    )
    cleaned_docs = collect_by_doc_id(
        spark.read.parquet(f"{output_dir}/documents.parquet")
    )
    assert set(cleaned_docs) == set(texts) - {20} and cleaned_docs[21].text.endswith(
        "[EMAIL]"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    for sequence in spark.read.parquet(f"{output_dir}/sequences.parquet").collect():
        sequence_texts = [cleaned_docs.pop(doc_id).text for doc_id in sequence.doc_ids]
        encodings = tokenizer.encode_batch(sequence_texts, add_special_tokens=False)
        expected = [token for encoding in encodings for token in [*encoding.ids, 0]]
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert not cleaned_docs
