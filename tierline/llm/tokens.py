"""Tokenize a corpus into pieces that each fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tierline.llm.arrays import (
    SLICE_BYTES,
    SPACE_BYTE,
    Texts,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    release_memory,
)
from tierline.llm.corpus import (
    select_id_and_bytes,
    prevent_reevaluation,
    deduplicate_by_id,
    text_to_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 32 << 20
WORDS_PER_TEXT = 200
TEXTS_PER_CALL = 200
EMPTY_WORDS = pa.array([], pa.large_binary())

PUNCTUATION = ".,;:!?\n"
IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION.encode()))
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
IS_PRINTABLE = (np.arange(256) > SPACE_BYTE) & (np.arange(256) < 0x7F)


def tokenize_documents(
    docs: DataFrame,
    max_tokens: int = 2048,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append `eos_token_id`, and split only those longer than `max_tokens`.

    The first piece holds the remainder and all later pieces are full. Returns `doc_id`, `piece`,
    `start` (token offset within the document), `length` and `ids` (little-endian unsigned 32-bit).
    Null or empty text yields only the EOS token, invalid UTF-8 decodes as U+FFFD, and documents are deduplicated
    with `deduplicate_by_id`. `tokenizer_file` defaults to a file in `$TOKENIZER_DIR`; executors don't need it.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer_broadcast = _broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            for rows, texts in Texts.of(batch["text"]).slices(2 * SLICE_BYTES):
                ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_tokens,
                )
        del encoder
        release_memory()

    texts = select_id_and_bytes(deduplicate_by_id(docs))
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def count_tokens(
    spark: SparkSession, text_col: str = "text", tokenizer_file: str | None = None
) -> Column:
    """Count the tokens `tokenize_documents` produces for each full text, including EOS. Null is treated as empty."""
    tokenizer_broadcast = _broadcast_tokenizer(spark, tokenizer_file)

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            token_counts = np.ones(len(texts), np.int64)
            for rows, chunk in Texts.of(texts).slices(2 * SLICE_BYTES):
                token_counts[rows] += np.diff(encoder.encode(chunk)[1])
            yield pa.array(token_counts)
        del encoder
        release_memory()

    return prevent_reevaluation(arrow_udf(count_batch_tokens, "long"))(
        text_to_bytes(text_col)
    )


def _broadcast_tokenizer(spark: SparkSession, tokenizer_file: str | None) -> Broadcast:
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


class Encoder:
    """A tokenizer that caches token ids per distinct word when that is equivalent to encoding full texts.

    The byte-level split pattern has no lookbehind, and no token spans from a printable character to
    a space or from a letter to punctuation. Text can therefore be pre-split at those boundaries.
    Other tokenizer types fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_word_splitting(json.loads(tokenizer_json))
        self._words = self._ids = EMPTY_WORDS
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        if not self._by_word:
            return self._encode_each(_decode_utf8(texts.to_arrow()))
        boundaries = _find_word_boundaries(texts)
        words = Texts(texts.data, boundaries).to_arrow().dictionary_encode()
        encoded = Texts.of(
            self._ids_of(words.dictionary.cast(EMPTY_WORDS.type)).take(words.indices)
        )
        return (
            encoded.data.view(TOKEN_ID_DTYPE),
            encoded.bounds[np.searchsorted(boundaries, texts.bounds)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's packed token ids. The cache is probed against the words to keep the hash table small."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words = self._ids = EMPTY_WORDS
        word_indices = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[word_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(distinct_words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words concatenated at safe boundaries, then recover each word's ids from token byte lengths."""
        data, offsets = Texts.of(_decode_utf8(words))
        can_merge = np.zeros(len(data) + 1, bool)
        can_merge[_find_word_boundaries(Texts(data, offsets[:0]))] = True
        can_merge[offsets[::WORDS_PER_TEXT]] = False
        ids, _ = self._encode_each(
            Texts(data, offsets[~can_merge[offsets]]).to_arrow().cast(pa.string())
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), offsets
        )
        return (
            Texts(ids.view(np.uint8), token_offsets * TOKEN_ID_DTYPE.itemsize)
            .to_arrow()
            .cast(EMPTY_WORDS.type)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL].to_pylist()
            ids += [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
        offsets = sizes_to_offsets(list(map(len, ids)))
        return (
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE, offsets[-1]),
            offsets,
        )


def _decode_utf8(texts: pa.Array) -> pa.Array:
    """Decode bytes to strings, replacing invalid UTF-8 with U+FFFD."""
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def _supports_word_splitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_are_safe = all(
        token["content"].isascii()
        and not set(token["content"]) & set(PUNCTUATION + " ")
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
    model = config["model"]
    is_plain_byte_bpe = (
        model.get("type") == "BPE"
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    )
    return bool(
        is_byte_level
        and added_tokens_are_safe
        and is_plain_byte_bpe
        and not config["normalizer"]
    )


def _find_word_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets where splitting doesn't change tokenization, including both ends of each text."""
    data = texts.data
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[2:] == SPACE_BYTE) + 2
    punctuation = np.flatnonzero(IS_PUNCTUATION.take(data[1:])) + 1
    # A two-byte UTF-8 character with a lead byte above 0xC2 is never whitespace.
    follows_two_byte_char = (
        (data[spaces - 2] > 0xC2)
        & (data[spaces - 2] < 0xE0)
        & (data[spaces - 1] >> 6 == 2)
    )
    is_boundary[spaces[IS_PRINTABLE[data[spaces - 1]] | follows_two_byte_char]] = True
    is_boundary[punctuation[IS_LETTER[data[punctuation - 1]]]] = True
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // max_tokens)
    row = sizes_to_group_ids(piece_counts)
    piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = token_counts[row] - (piece_counts[row] - 1 - piece) * max_tokens
    length = np.minimum(end, max_tokens)
    packed_ids = Texts(
        ids.view(np.uint8), sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize
    ).to_arrow()
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row),
            "piece": piece.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": packed_ids,
        }
    )
