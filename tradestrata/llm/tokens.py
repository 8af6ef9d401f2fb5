"""Tokenization of documents into chunks of token ids that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tradestrata.llm import arrays
from tradestrata.llm.columns import valid_utf8_text

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_SLICE_BYTES = 4 * 1024 * 1024
_WORDS_PER_CALL = 2_000
_MAX_REMEMBERED_BYTES = 48 * 1024 * 1024

# Bytes that cannot start a whitespace character: excludes space, controls and four UTF-8 lead bytes.
_IS_NON_WHITESPACE_START = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def tokenize_and_chunk(
    docs: DataFrame,
    max_length: int = 2048,
    eos_token_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each full text, append ``eos_token_id`` and split it into chunks of ``max_length``.

    Only documents over ``max_length`` are split, and only the first chunk may be shorter. A chunk
    has ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32). The tokenizer is a byte-level BPE file on the driver, by default
    `DEFAULT_TOKENIZER` in the directory set by the ``TOKENIZER_DIR`` environment variable.

    Null or empty text yields only the EOS token. Rows are tokenized independently, so duplicate rows
    and null ids all produce chunks. Other columns are ignored; empty input returns no chunks.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    definition = Path(path).read_text(encoding="utf-8")
    _validate_byte_level_tokenizer(definition)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Broadcast values are cached per worker, so its tasks share one encoder and word cache.
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = WordEncoder(
                    broadcast_state.value["definition"]
                )
            for row_slice in arrays.iter_text_slices(batch["text"], _SLICE_BYTES):
                ids, offsets = broadcast_state.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _split_into_chunks(
                    batch["doc_id"][row_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )
                # Arrow would otherwise retain each slice's freed memory for the worker's lifetime.
                pa.default_memory_pool().release_unused()

    texts = docs.select(col("doc_id").cast("long"), valid_utf8_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


class WordEncoder:
    """A byte-level tokenizer that caches the token ids of each distinct word.

    Such a tokenizer never merges across a space that precedes a visible character, so splitting
    texts there does not change the ids. The cache is cleared when it exceeds a fixed size.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = arrays.get_bytes_and_offsets(texts)
        is_word_boundary = np.zeros(len(data) + 1, bool)
        is_word_boundary[:-2] = (data[:-1] == 0x20) & _IS_NON_WHITESPACE_START[data[1:]]
        is_word_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_boundary)
        words = arrays.to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        # Probe with the cached words so that the hash table is built on the smaller side.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words) + 1, -1)
        cache_idx[matches] = np.arange(len(matches))
        is_cache_miss = cache_idx[:-1] < 0
        new_words = words.filter(is_cache_miss)
        cache_idx[:-1][is_cache_miss] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._tokenize, batches)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return self._ids.take(cache_idx[:-1])

    def _tokenize(self, words: pa.Array) -> pa.Array:
        word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [word_strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        token_starts = arrays.sizes_to_offsets(self._token_bytes[ids])
        offsets = np.searchsorted(token_starts, arrays.get_bytes_and_offsets(words)[1])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _validate_byte_level_tokenizer(definition: str) -> None:
    """Raise ``ValueError`` if `WordEncoder` cannot reproduce the tokenizer's ids exactly."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        or any(
            " " in token["content"] or not token["content"].isascii()
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Only byte-level tokenizers that leave the text as it is are supported"
        )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_chunks = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_idx = arrays.positions_in_segments(n_chunks)
    ends = doc_lengths[doc_idx] - (n_chunks[doc_idx] - 1 - chunk_idx) * max_length
    starts = np.maximum(ends - max_length, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": arrays.to_binary_array(
                ids.astype("<u4", copy=False), arrays.sizes_to_offsets(ends - starts)
            ),
        }
    )
