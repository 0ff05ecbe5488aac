"""Test that injected benchmark items are detected and clean documents are not flagged."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from countinghouse.llm.decontamination import (
    align,
    find_contamination,
    flag_contamination,
)
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    with_edge_case_texts,
)

WORD_LIST_STRATEGY = st.lists(st.integers(0, 3), max_size=12)


def smith_waterman_score(item: list, passage: list) -> int:
    scores = {}
    for row, item_word in enumerate(item):
        for column, passage_word in enumerate(passage):
            diagonal_score = scores.get((row - 1, column - 1), 0) + (
                2 if item_word == passage_word else -1
            )
            gap_score = (
                max(scores.get((row - 1, column), 0), scores.get((row, column - 1), 0))
                - 1
            )
            scores[row, column] = max(0, diagonal_score, gap_score)
    return max(scores.values(), default=0)


def create_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 as item"
    )


@given(WORD_LIST_STRATEGY, WORD_LIST_STRATEGY)
def test_align_returns_optimal_score_and_span(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == smith_waterman_score(item, passage)
        == smith_waterman_score(item, passage[start:end])
    )


def test_detects_exact_edited_and_partial_copies(spark):
    items = [generate_text(1000 + n, 40).split() for n in range(8)]
    copies = [
        items[0],
        [f"{word.upper()}," for word in items[1]],
        ["other" if i % 4 == 3 else word for i, word in enumerate(items[2])],
        [word for i, word in enumerate(items[3]) if i % 5],
        [word if i % 4 else f"{word} indeed" for i, word in enumerate(items[4])],
        items[5][20:] + items[5][:20],
        items[6][10:25],
    ]
    contaminated_texts = [
        " ".join([generate_text(n, 60), *copy, generate_text(50 + n, 9)])
        for n, copy in enumerate(copies)
    ]
    clean_texts = [
        " ".join(items[7][:6]),
        " ".join(sorted(items[7])),
        generate_text(99, 30_000),
    ]
    texts = with_edge_case_texts(
        [
            *contaminated_texts,
            *clean_texts,
            *(generate_text(200 + n, 300) for n in range(40)),
        ]
    )
    benchmark_rows = [(n, " ".join(item)) for n, item in enumerate(items)]
    benchmark_rows += [
        (20, benchmark_rows[0][1]),
        benchmark_rows[1],
        (21, None),
        (22, ""),
        (None, "one"),
    ]
    matches = collect_by_doc_id(
        find_contamination(
            make_documents_df(spark, texts), create_benchmark_df(spark, benchmark_rows)
        )
    )
    assert {doc_id: row.item_id for doc_id, row in matches.items()} == {
        n: n for n in range(7)
    }
    assert (matches[0].similarity, matches[0].start, matches[0].end) == (1, 60, 100)
    assert 0.5 < matches[2].similarity < 0.7


def test_detects_item_present_in_most_documents(spark):
    item = generate_text(1000, 20)
    texts = {n: f"{generate_text(n, 30)} {item if n % 3 else ''}" for n in range(90)}
    flags = collect_by_doc_id(
        flag_contamination(
            make_documents_df(spark, texts), create_benchmark_df(spark, [(5, item)])
        )
    )
    assert {n: (row.contaminated, row.item_id) for n, row in flags.items()} == {
        n: (True, 5) if n % 3 else (False, None) for n in texts
    }


@pytest.mark.parametrize(
    ("texts", "items"), [({}, [(1, "an item")]), ({1: "a text"}, [])]
)
def test_empty_input_returns_no_matches(spark, texts, items):
    assert (
        find_contamination(
            make_documents_df(spark, texts), create_benchmark_df(spark, items)
        ).count()
        == 0
    )
