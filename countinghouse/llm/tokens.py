"""Tokenize text on Spark executors using a Hugging Face `tokenizers` file."""

import os
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE

from countinghouse.llm.batches import (
    Batches,
    Texts,
    build_list_array,
    iter_chunks,
    release_memory,
)

TOKENIZER_CHUNK_BYTES = 2**22
REMEMBERED_WORDS = 400_000

# Bytes that cannot start a UTF-8 whitespace character.
_VISIBLE_MASK = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
_ASCII_LETTER_MASK = bytes(bytes([byte]).isalpha() for byte in range(256))
_PUNCTUATION_MASK = bytes(byte in b'!"#$%&()*,-./:;?' for byte in range(256))
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_LATIN_SECOND_BYTE_MASK = bytes(
    byte > 127 and chr(byte + 64) in _LATIN_LETTERS for byte in range(256)
)
_PROBE_TEXT = f"It's one of the  words,\n \tin a line: 12 345 (ÉΣ σ) -- 'll 字 . Été {_LATIN_LETTERS} é.\nA!'s "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors. Its size depends only on the vocabulary."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def tokenize_batches(
    batches: Batches, tokenizer: Broadcast, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of rows with their concatenated token ids and per-text offsets.

    `end_id` is appended to each text. No other special tokens are added.
    """
    encoder = _Encoder(tokenizer.value)
    for batch in iter_chunks(batches, size=TOKENIZER_CHUNK_BYTES):
        ids, offsets = encoder.encode(Texts.of(batch["text"]))
        yield batch, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
    del encoder
    release_memory()


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack token ids into a binary column of little-endian uint32 values, split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class _Encoder:
    """Tokenizer wrapper with two fast paths, each enabled only if it matches on a probe text.

    If tokens never span word boundaries, each distinct word is encoded once and cached. If the
    tokenizer preprocesses Latin words character by character, they are passed directly to its model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if isinstance(self._tokenizer.model, BPE):
            # Words are already deduplicated, and the BPE cache outlives its model in a reused worker.
            self._tokenizer.model._resize_cache(0)
        probe = Texts.join([_PROBE_TEXT.encode()])
        words = probe.cut_at(_find_word_starts(probe))
        expected = self._ask(probe.cut_at([0])).flatten()
        self._by_word = self._ask(words).flatten().equals(expected)
        self._spelling = {
            ord(letter): self._prepare(letter) for letter in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = self._prepare(" a")[:-1]
        self._by_letter = self._by_word and self._ask_model(words).flatten().equals(
            expected
        )
        self._words = words[:0]
        self._ids = self._ask(self._words)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        starts = _find_word_starts(texts) if self._by_word else texts.bounds[:-1]
        num_cached = min(len(self._words), REMEMBERED_WORDS if self._by_word else 0)
        dict_array = pa.concat_arrays(
            [self._words[:num_cached], texts.cut_at(starts)]
        ).dictionary_encode()
        self._words = dict_array.dictionary
        tokenize = self._ask_model if self._by_letter else self._ask
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], tokenize(self._words[num_cached:])]
        )
        ids = self._ids.take(dict_array.indices[num_cached:])
        offsets = ids.offsets.to_numpy()[np.searchsorted(starts, texts.bounds)]
        return ids.flatten().to_numpy(), offsets.astype(np.int64)

    def _prepare(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to `text`."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer
            else text
        )

    def _ask(self, parts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return _to_id_list_array(
            encode(part, add_special_tokens=False).ids
            for part in _to_numpy_strings(parts)
        )

    def _ask_model(self, words: pa.Array) -> pa.Array:
        is_latin = pc.match_substring_regex(
            words.view(pa.large_string()), f"^ ?[{_LATIN_LETTERS}]+$"
        )
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling
        latin_ids = _to_id_list_array(
            [token.id for token in tokenize(word.translate(translation_table))]
            for word in _to_numpy_strings(words.filter(is_latin))
        )
        non_latin_ids = self._ask(words.filter(pc.invert(is_latin)))
        indices = pc.rank(is_latin, tiebreaker="first").to_numpy() - 1
        return pa.concat_arrays([non_latin_ids, latin_ids]).take(indices)


def _to_numpy_strings(parts: pa.Array) -> np.ndarray:
    return parts.view(pa.large_string()).to_numpy(zero_copy_only=False)


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    flat_ids, offsets = array("i"), array("i", [0])
    for ids in id_lists:
        flat_ids.fromlist(ids)
        offsets.append(len(flat_ids))
    return build_list_array(
        np.frombuffer(flat_ids, np.int32), np.frombuffer(offsets, np.int32)
    )


def _find_word_starts(texts: Texts) -> np.ndarray:
    """Return the byte offsets at which words start.

    A word starts at the beginning of a text, at a space before a visible character, at punctuation
    after a Latin letter, or at a letter preceded by punctuation and a newline.
    """
    octets = texts.octets
    is_letter = texts.flags(_ASCII_LETTER_MASK).copy()
    is_punctuation = texts.flags(_PUNCTUATION_MASK)
    is_letter[1:] |= (octets[:-1] == 0xC3) & texts.flags(_LATIN_SECOND_BYTE_MASK)[1:]
    is_start = np.zeros(len(octets) + 1, bool)
    is_start[:-2] = (octets[:-1] == ord(" ")) & texts.flags(_VISIBLE_MASK)[1:]
    is_start[texts.bounds - 1] = False
    is_start[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_start[2:-1] |= is_punctuation[:-2] & (octets[1:-1] == ord("\n")) & is_letter[2:]
    is_start[texts.bounds] = True
    return np.flatnonzero(is_start[:-1])
