"""Test word- and byte-level passage deduplication against a brute-force sliding window."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countinghouse.llm.arrays import sizes_to_offsets
from countinghouse.llm.substring_dedup import ReferenceIndex, remove_copied_passages
from countinghouse.llm.suffix_dedup import RunLengthIndex, remove_repeated_bytes
from countinghouse.llm.suffixes import append_sentinels
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_edge_case_texts,
)

SEQUENCES = st.lists(
    st.text("ab", min_size=1, max_size=14).map(str.encode), min_size=1, max_size=5
)


def find_duplicate_word_positions(texts: dict, window: int) -> dict[int, set[int]]:
    seen, duplicate_positions = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        starts = [i for i, ngram in enumerate(ngrams) if ngram in seen]
        duplicate_positions[doc_id] = {
            start + offset for start in starts for offset in range(window)
        }
        seen.update(ngrams)
    return duplicate_positions


def find_duplicate_byte_positions(texts: dict, window: int) -> dict[int, set[int]]:
    def extract_ngrams(text: str | None) -> list[bytes]:
        data = (text or "").encode()
        return [data[i : i + window] for i in range(len(data) - window + 1)]

    counts = Counter(ngram for text in texts.values() for ngram in extract_ngrams(text))
    duplicate_positions = {doc_id: set() for doc_id in texts}
    for doc_id, text in texts.items():
        for i, ngram in enumerate(extract_ngrams(text)):
            if counts[ngram] > 1:
                duplicate_positions[doc_id].update(range(i, i + window))
    return duplicate_positions


def expand_ranges(ranges: list) -> set[int]:
    assert all(
        left.end < right.start for left, right in zip(ranges, ranges[1:], strict=False)
    )
    return {i for start, end in ranges for i in range(start, end)}


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(1)
    shared_words = generate_text(0, 140).split()
    edited_copies = [
        " ".join(w if rng.random() > 0.015 else "x" for w in shared_words)
        for _ in range(25)
    ]
    partial_copies = [
        f"{generate_text(n, 30)} {' '.join(shared_words[:n])}\n{generate_text(-n, 9)}"
        for n in range(46, 56)
    ]
    return with_edge_case_texts(
        [
            *partial_copies,
            *edited_copies,
            "\t \n".join(shared_words),
            f"{generate_text(70, 60)} twice in one text {generate_text(70, 60)}",
            "la li " * 400,
            "la li " * 26,
            "b" * 201,
            "c" * 200,
            f"{generate_text(71, 30_000)} {generate_text(72, 80)}",
            generate_text(72, 80),
            *(" ".join(rng.choices("ab", k=150)) for _ in range(8)),
        ]
    )


@pytest.mark.parametrize(("window", "crowd"), [(50, 1000), (10, 3)])
def test_removes_duplicate_passages_from_later_documents(spark, texts, window, crowd):
    result = collect_by_doc_id(
        remove_copied_passages(make_documents_df(spark, texts), window, crowd)
    )
    expected = find_duplicate_word_positions(texts, window)
    assert {
        doc_id: expand_ranges(row.removed) for doc_id, row in result.items()
    } == expected
    for doc_id, row in result.items():
        words = (texts[doc_id] or "").encode().split()
        expected_words = [
            word for i, word in enumerate(words) if i not in expected[doc_id]
        ]
        assert (row.n_words, row.text.encode().split()) == (len(words), expected_words)
        assert row.removed or row.text == (texts[doc_id] or "")


@pytest.mark.parametrize(("window", "crowd"), [(200, 3), (24, 1000)])
def test_removes_all_occurrences_of_repeated_byte_spans(spark, texts, window, crowd):
    result = collect_by_doc_id(
        remove_repeated_bytes(make_documents_df(spark, texts), window, crowd)
    )
    expected = find_duplicate_byte_positions(texts, window)
    assert {
        doc_id: expand_ranges(row.removed) for doc_id, row in result.items()
    } == expected
    for doc_id, row in result.items():
        data = (texts[doc_id] or "").encode()
        expected_bytes = bytes(
            byte for i, byte in enumerate(data) if i not in expected[doc_id]
        )
        assert (row.n_bytes, row.kept) == (len(data), expected_bytes)


@pytest.mark.parametrize("remove", [remove_copied_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_documents_df(spark, {})).count() == 0


def build_block(passages: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    symbols = np.frombuffer(b"".join(passages), np.uint8)
    return append_sentinels(symbols, sizes_to_offsets(list(map(len, passages))))


def longest_prefix_length(text: bytes, predicate) -> int:
    return max(
        length
        for length in range(len(text) + 1)
        if not length or predicate(text[:length])
    )


@given(SEQUENCES)
@settings(deadline=None)
def test_factorization_is_greedy_and_references_only_earlier_documents(passages):
    symbols, offsets = build_block(passages)
    index = ReferenceIndex(
        symbols, np.repeat(np.arange(len(passages)), np.diff(offsets))
    )
    expected = []
    for i, remaining in enumerate(passages):
        while remaining:
            expected.append(
                longest_prefix_length(remaining, b"|".join(passages[:i]).__contains__)
            )
            remaining = remaining[max(expected[-1], 1) :]
        expected.append(0)
    assert index.factor(offsets)[1].tolist() == expected


def test_detects_duplicate_spanning_factor_boundary():
    symbols, offsets = build_block([b"xab", b"abcd", b"xabcd"])
    index = ReferenceIndex(symbols, np.repeat(np.arange(3), np.diff(offsets)))
    starts, lengths = index.factor(offsets)
    assert lengths.max() < 4
    assert index.windows_across_boundaries(starts, lengths, 4).tolist() == [
        offsets[2] + 1
    ]


@given(SEQUENCES)
@settings(deadline=None)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(passages):
    symbols, offsets = build_block(passages)
    corpus = b"|".join(passages)

    def is_repeated(substring: bytes) -> bool:
        return corpus.find(substring) != corpus.rfind(substring)

    suffixes = [passage[i:] for passage in passages for i in range(len(passage) + 1)]
    statistics = RunLengthIndex.build(symbols).matching_statistics(symbols, offsets)
    assert statistics.tolist() == [
        longest_prefix_length(suffix, is_repeated) for suffix in suffixes
    ]


def test_duplicates_add_few_runs_to_index():
    text = generate_text(3, 100).encode()
    single_copy_index, multi_copy_index = (
        RunLengthIndex.build(build_block([text] * copies)[0]) for copies in (1, 50)
    )
    assert len(multi_copy_index.heads) <= len(single_copy_index.heads) + 50
