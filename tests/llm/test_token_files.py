"""Tests that token files round-trip to the same IDs as tokenizing each full text."""

import heapq
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from countinghouse.llm import tokens
from countinghouse.llm.batches import Texts
from countinghouse.llm.huffman import HuffmanCode, compute_code_lengths
from countinghouse.llm.token_files import read_token_files, write_token_files
from countinghouse.llm.tokens import tokenizer_path
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_texts

FRAGMENTS = [*" \n\t  　\x85\x1c'.1aÉΣ字́", *"×é-", "  ", "'s", " the", "<|endoftext|>"]


@pytest.mark.parametrize("count", [0, 40])
def test_token_files_contain_all_documents_in_order(spark, tmp_path, configure, count):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = (
        with_edge_case_texts(generate_text(n, n**3) for n in range(count))
        if count
        else {}
    )
    path = tokenizer_path("byte_bpe_50k.json")
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        make_documents_df(spark, texts), output_dir, path, end_id=2, block_tokens=64
    )
    rows = sorted(read_token_files(spark, output_dir).collect())
    assert [row.doc_id for row in rows] == sorted(texts)
    tokenizer, offset = Tokenizer.from_file(path), 0
    for row in rows:
        ids = [
            *tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids,
            2,
        ]
        assert (row.start, row.n_tokens) == (offset, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        offset += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = tokens._Encoder(tokenizer.to_str())

    @given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
    @settings(deadline=None, max_examples=300)
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(Texts.join([text.encode() for text in texts]))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


@given(
    st.lists(st.integers(0, 70_000) | st.integers(0, 3), min_size=1), st.integers(1, 9)
)
@settings(deadline=None)
def test_blocks_decode_independently(ids, block_size):
    symbols, counts = np.unique(ids, return_counts=True)
    code = HuffmanCode(symbols, compute_code_lengths(counts, 12))
    payload, checkpoints = code.encode(np.array(ids), block_size)
    assert code.decode(payload, checkpoints, block_size, len(ids)).tolist() == ids
    for block_index, checkpoint in enumerate(checkpoints):
        expected = ids[block_index * block_size :][:block_size]
        assert (
            code.decode(payload, [checkpoint], block_size, len(expected)).tolist()
            == expected
        )


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=20))
def test_loose_length_limit_matches_unconstrained_huffman_cost(counts):
    heap, expected_bits = sorted(counts), 0
    while len(heap) > 1:
        merged_weight = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged_weight)
        expected_bits += merged_weight
    assert compute_code_lengths(np.array(counts), 20) @ counts == expected_bits


def test_tight_length_limit_yields_optimal_length_limited_code():
    counts = np.array([1, 1, 2, 4, 8, 16, 32])
    feasible = (
        bits for bits in product(range(1, 5), repeat=7) if sum(2**-n for n in bits) <= 1
    )
    lengths = compute_code_lengths(counts, 4)
    assert (lengths.max(), lengths @ counts) == (
        4,
        min(bits @ counts for bits in feasible),
    )
    with pytest.raises(ValueError, match="cannot be coded"):
        compute_code_lengths(counts, 2)
