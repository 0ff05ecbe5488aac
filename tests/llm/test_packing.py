"""Test that packing keeps each token exactly once and is about as dense as best-fit decreasing."""

import bisect
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from countinghouse.llm.packing import (
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
)
from countinghouse.llm.tokens import tokenizer_path
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_texts


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect.bisect_left(remaining_capacities, length)
        bisect.insort(
            remaining_capacities,
            (
                remaining_capacities.pop(best_bin)
                if best_bin < len(remaining_capacities)
                else capacity
            )
            - length,
        )
    return len(remaining_capacities)


def group_by_sequence(placements: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for placement in sorted(placements, key=lambda placement: placement.offset):
        assert placement.offset == sum(
            previous.length for previous in sequences[placement.sequence_id]
        )
        assert placement.offset + placement.length <= capacity
        sequences[placement.sequence_id].append(placement)
    return sequences


def create_pieces_df(spark, lengths: list[int]):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id long, piece int, length long")


def test_packing_round_trips_every_document(spark):
    texts = with_edge_case_texts(
        [generate_text(0, 5000), *(generate_text(n, n) for n in range(1, 60))]
    )
    path = tokenizer_path("word_bpe_49k.json")
    pieces_df = tokenize_and_split(
        make_documents_df(spark, texts), path, end_id=0, capacity=64
    )
    placements_df = pack_pieces(pieces_df.drop("ids"), 64)
    group_by_sequence(placements_df.collect(), 64)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(pieces_df, placements_df).collect()
    }
    restored = defaultdict(list)
    for placement in sorted(placements_df.collect()):
        assert (
            placement.start == len(restored[placement.doc_id]) == 64 * placement.piece
        )
        token_ids = np.frombuffer(sequences[placement.sequence_id], "<u4")[
            placement.offset :
        ][: placement.length]
        restored[placement.doc_id] += token_ids.tolist()
    tokenizer = Tokenizer.from_file(path)
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def test_assigns_each_piece_to_best_fit_sequence(spark):
    placements = pack_pieces(create_pieces_df(spark, [8, 7, 6, 4, 3, 2]), 10).collect()
    sequences = group_by_sequence(placements, 10).values()
    assert sorted(
        [placement.length for placement in sequence] for sequence in sequences
    ) == [[6, 4], [7, 3], [8, 2]]


@pytest.mark.parametrize(
    "draw_length",
    [
        lambda rng: 1,
        lambda rng: 700,
        lambda rng: min(int(rng.lognormvariate(6, 1)) + 1, 2048),
    ],
    ids=["tiny", "equal", "spread"],
)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, draw_length):
    rng = random.Random(0)
    lengths = [draw_length(rng) for _ in range(3000)]
    placements = pack_pieces(create_pieces_df(spark, lengths), 2048).collect()
    assert sorted(placement.doc_id for placement in placements) == list(range(3000))
    assert len(group_by_sequence(placements, 2048)) <= 1.005 * best_fit_decreasing(
        lengths, 2048
    )


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, {}), tokenizer_path("word_bpe_49k.json"), 0, 64
    )
    assert pack_pieces(pieces_df, 64).count() == 0


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length from 1 to 10"):
        pack_pieces(create_pieces_df(spark, [3, 11]), 10)
