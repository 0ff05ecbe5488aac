"""Test quality metrics against a pure-Python reference, and filtering against held-out labels."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from countinghouse.llm import quality
from countinghouse.llm.copy_weights import compute_duplicate_weights, with_weights
from countinghouse.llm.documents import read_corpus_table
from countinghouse.llm.language_model import FALLBACK_DISCOUNTS, ModelArrays, train
from countinghouse.llm.quality import assess_quality
from countinghouse.llm.word_order import PAIRS_PER_SHARD, score_word_order
from countinghouse.operators import joins
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_edge_case_texts,
)


def reference_quality_metrics(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    word_trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(word_trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(word_trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        len(re.findall(rb"[#*$%&|<>]", data)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def trigrams(text: str) -> list[bytes]:
    padded = b"\xff\xff" + text.encode() + b"\xfe"
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


def fit_reference_kneser_ney(texts: list[str]):
    """Fit textbook modified Kneser-Ney and return a function for P(last byte | context)."""
    counts = {3: Counter(ngram for text in texts for ngram in trigrams(text))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        for k, fallback in enumerate(FALLBACK_DISCOUNTS, 1):
            can_estimate = n[k] and n[1] + n[2]
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if can_estimate
                else 0
            )
            discounts[order, k] = estimate if 0 < estimate < k else fallback
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        context_counts = counts_by_context[ngram[:-1]]
        ngram_count = counts[len(ngram)][ngram]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(
            discounts[len(ngram), min(count, 3)] for count in context_counts
        )
        discounted_count = (
            ngram_count - discounts[len(ngram), min(ngram_count, 3)]
            if ngram_count
            else 0
        )
        return (discounted_count + backoff_mass * probability(ngram[1:])) / sum(
            context_counts
        )

    return probability


def test_model_matches_modified_kneser_ney_on_seen_and_unseen_text(spark):
    corpora = {1: [generate_text(n, 40) for n in range(9)], 2: ["abab", ""]}
    rows = [(language, text) for language, texts in corpora.items() for text in texts]
    model_df, _ = train(
        spark.createDataFrame(rows, "language long, text string"), order=3
    )
    arrays = ModelArrays.of(model_df.toArrow(), 3)
    for language, texts in corpora.items():
        probability, eval_texts = fit_reference_kneser_ney(texts), [
            *texts,
            "quite unseen zzz",
            generate_text(99, 30),
        ]
        assert sum(
            probability(b"an" + bytes([byte])) for byte in range(256)
        ) == pytest.approx(1)
        batch = pa.record_batch(
            {"text": eval_texts, "language": [language] * len(eval_texts)}
        )
        expected = [
            -sum(math.log2(probability(ngram)) for ngram in trigrams(t))
            for t in eval_texts
        ]
        assert arrays.bits(batch) == pytest.approx(expected, rel=1e-5)


@pytest.fixture(scope="module")
def texts() -> dict:
    # The first three texts are synthetic low-quality examples.
    garbled = " ".join(generate_text(500 + n, 3).replace(" ", "") for n in range(100))
    formulaic = " ".join(str(10_000 + number) for number in range(300))
    repetitive = "same line again\n \n" * 40
    clean = [generate_text(n, 150) for n in range(80)]
    return with_edge_case_texts(
        [garbled, formulaic, repetitive, *clean, generate_text(99, 20_000)]
    )


@pytest.fixture(scope="module")
def assessed(spark, texts) -> dict:
    return collect_by_doc_id(assess_quality(make_documents_df(spark, texts)))


def test_base_metrics_match_reference(texts, assessed):
    columns = (
        "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    )
    actual = {
        doc_id: tuple(row[column] for column in columns)
        for doc_id, row in assessed.items()
    }
    assert actual == {
        doc_id: reference_quality_metrics(text) for doc_id, text in texts.items()
    }


def test_rejects_perplexity_outliers_and_keeps_clean_text(assessed):
    garbled, formulaic = assessed[0], assessed[1]
    assert not garbled.base_failed and garbled.log_perplexity > garbled.upper_band
    assert not formulaic.base_failed and formulaic.log_perplexity < formulaic.lower_band
    assert all(row.kept is (doc_id >= 3) for doc_id, row in assessed.items())


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), edits):
        words[position] = generate_text(seed + position, 1)
    return " ".join(words)


def test_downweights_duplicates_but_not_texts_sharing_one_line(spark):
    groups = [
        [generate_text(0, 100)] * 8,
        [apply_random_edits(generate_text(1, 200), n, edits=2) for n in range(300)],
        [f"{generate_text(2, 8)}\n{generate_text(10 + n, 300)}" for n in range(30)]
        + ["one", "two"],
        ["", " ?! "],
    ]
    rows = [(group_id, text) for group_id, group in enumerate(groups) for text in group]
    docs_df = spark.createDataFrame(
        [(doc_id, 1, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, language long, group long, text string",
    )
    group_weights_df = (
        with_weights(docs_df, *compute_duplicate_weights(docs_df))
        .groupBy("group")
        .sum("weight")
    )
    exact_dup_weight, near_dup_weight, distinct_weight, wordless_weight = (
        total for _, total in sorted(group_weights_df.collect())
    )
    assert (exact_dup_weight, distinct_weight, wordless_weight) == (
        1,
        32,
        1,
    ) and 0.5 < near_dup_weight < 3


@pytest.mark.parametrize(
    ("copied", "copies", "edits"), [(3, 50, 0), (3, 900, 2), (0, 900, 0)]
)
def test_large_duplicate_group_does_not_affect_filtering(
    spark, texts, assessed, copied, copies, edits
):
    duplicates = {
        1000 + n: apply_random_edits(texts[copied], n, edits) for n in range(copies)
    }
    result = collect_by_doc_id(
        assess_quality(make_documents_df(spark, texts | duplicates))
    )
    assert {doc_id: row.kept for doc_id, row in result.items()} == {
        doc_id: assessed[copied if doc_id in duplicates else doc_id].kept
        for doc_id in texts | duplicates
    }


def test_dominant_other_language_does_not_affect_scores_or_filtering(spark, texts):
    texts_with_duplicates = texts | {
        1000 + doc_id: texts[doc_id] for doc_id in range(40)
    }
    docs_df = make_documents_df(spark, texts_with_duplicates).select(
        "doc_id", "text", "lang"
    )
    other_language_df = spark.range(10_000, 280_000).select(
        "id", F.col("id").cast("string"), F.lit("de")
    )
    result_df = assess_quality(docs_df.union(other_language_df)).filter(
        F.col("doc_id") < 10_000
    )
    assert collect_by_doc_id(result_df) == collect_by_doc_id(assess_quality(docs_df))


def test_results_match_when_weights_exceed_broadcast_limit(spark, texts, monkeypatch):
    docs_df = make_documents_df(
        spark,
        texts
        | {1000 + n: apply_random_edits(texts[3 + n % 5], n, 1) for n in range(60)},
    )
    expected = collect_by_doc_id(assess_quality(docs_df))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    spark.conf.set(config_key, -1)
    try:
        assert collect_by_doc_id(assess_quality(docs_df)) == expected
    finally:
        spark.conf.set(config_key, original_threshold)


def generate_markov_words(seed: int, length: int) -> list[str]:
    """Generate synthetic words from a Markov chain with at most eight successors per state."""
    rng = random.Random(seed)
    state = seed % 400
    words = []
    for _ in range(length):
        state = random.Random(8 * state + rng.randrange(8)).randrange(400)
        words.append(generate_text(state, 2).replace(" ", ""))
    return words


def test_rejects_shuffled_text_and_keeps_ordered_text(spark):
    ordered = {n: generate_markov_words(n, 150) for n in range(200)}
    # These texts are deliberately shuffled. The last one is also added as a duplicate group.
    shuffled = {
        n: random.Random(n).sample(generate_markov_words(n, 900), 900)
        for n in range(200, 205)
    }
    words_by_doc_id = ordered | shuffled | {n: shuffled[204] for n in range(205, 230)}
    docs_df = make_documents_df(
        spark, {doc_id: " ".join(words) for doc_id, words in words_by_doc_id.items()}
    )
    assert {row.doc_id for row in assess_quality(docs_df).collect() if row.kept} == set(
        ordered
    )


def test_word_order_score_matches_brute_force_bigram_counts(spark):
    texts = [generate_text(n, 200) for n in range(40)] + ["", "one", "so so"]
    counts_per_doc = [Counter(pairwise(text.split())) for text in texts]
    bigrams_per_doc = [
        [
            bigram
            for bigram in doc_counts
            if doc_counts[bigram] > doc_counts[bigram[::-1]]
        ]
        for doc_counts in counts_per_doc
    ]
    doc_frequencies = Counter(
        bigram for bigrams in bigrams_per_doc for bigram in bigrams
    )
    expected = {}
    for doc_id, bigrams in enumerate(bigrams_per_doc):
        margins = [
            doc_frequencies[bigram] - 1 - doc_frequencies[bigram[::-1]]
            for bigram in bigrams
        ]
        if votes := [math.copysign(1, margin) for margin in margins if margin]:
            expected[doc_id] = (doc_id, len(votes), sum(votes) / len(votes))
    rows = [(doc_id, 1, text, 1.0) for doc_id, text in enumerate(texts)]
    docs_df = spark.createDataFrame(
        rows, "doc_id long, language long, text string, weight double"
    )
    assert (
        collect_by_doc_id(score_word_order(docs_df, word_count=10 * PAIRS_PER_SHARD))
        == expected
    )


def test_results_match_when_model_exceeds_broadcast_limit(
    spark, texts, assessed, monkeypatch
):
    monkeypatch.setattr(quality, "BUNDLE_BYTES", 20_000)
    assert (
        collect_by_doc_id(
            assess_quality(make_documents_df(spark, texts), broadcast_entries=0)
        )
        == assessed
    )


def test_filtering_agrees_with_labels(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assessed_df = assess_quality(read_corpus_table(spark, data_dir)).filter(
        F.col("n_words") >= 50
    )
    labelled_df = assessed_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] > 0.97 and keep_rate_by_label[0] < 0.2


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents_df(spark, {})).count() == 0
