"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache, partial
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tableferry.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    sizes_to_offsets,
    ragged_ranges,
    split_text_batches,
)
from tableferry.llm.corpus import with_document_key

ID_TYPE = np.dtype("<u4")

# About 40 MB. Each slice of texts is dictionary-encoded with the entire cache, so large slices amortise that cost.
_WORD_CACHE_SIZE = 900_000
_SLICE_BYTES = 6 * SLICE_BYTES
_BYTES_PER_CALL = 1 << 15

# Letters below this code point have no combining or context-dependent forms.
_LATIN_END = 0x250


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    max_tokens: int,
    word_by_word: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per piece: ``doc_id, piece, start, length`` and its token ``ids`` as little-endian uint32 values.

    Each text is tokenized in full and terminated with ``end_id``, so null or empty text produces only that token. Only
    documents longer than ``max_tokens`` are split. Each input row is a separate document regardless of its id, and
    empty input returns no rows. Other columns are ignored.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. Set ``word_by_word`` if the tokenizer discards
    whitespace and uses no context across it: each distinct word is then encoded once, which is several times faster.
    """
    texts = with_document_key(docs, id_column, text_column).selectExpr(
        "key.id AS doc_id", "text"
    )
    source = docs.sparkSession.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    tokenize = partial(
        _tokenize_batches,
        source=source,
        end_id=end_id,
        max_tokens=max_tokens,
        word_by_word=word_by_word,
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


class Encoder:
    """A batch tokenizer that returns a flat array of token ids and the start offset of each text."""

    def __init__(
        self, definition: str, remembered_words: int = _WORD_CACHE_SIZE
    ) -> None:
        # Spark allocates one core to this task, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._limit = remembered_words
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode(self._words)

    def whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each full text directly with the tokenizer."""
        encoded = self._encode(texts)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, tokenizing only uncached words. Caching the first words seen covers the frequent ones."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, word_lists.values]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        self._words, self._word_ids = (
            dict_encoded.dictionary[: self._limit],
            word_ids[: self._limit],
        )
        encoded = word_ids.take(dict_encoded.indices[num_cached:])
        return (
            encoded.values.to_numpy(),
            encoded.offsets.take(word_lists.offsets).to_numpy(),
        )

    @cached_property
    def _plain(self) -> _LatinWordEncoder:
        return _LatinWordEncoder(self._tokenizer)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        fast_path_ids = pa.array(
            map(self._plain.ids, words.to_pylist()),
            self._word_ids.type,
            size=len(words),
        )
        fallback_indices = np.flatnonzero(fast_path_ids.is_null())
        order = np.arange(len(words))
        order[fallback_indices] = len(words) + np.arange(len(fallback_indices))
        return pa.concat_arrays(
            [fast_path_ids, self._encode(words.take(fallback_indices))]
        ).take(order)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for batch_slice in slice_by_size(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)


class _LatinWordEncoder:
    """A fast path that passes Latin-script words, with optional trailing punctuation, directly to the tokenizer model.

    Normalisation and pre-tokenization cost three times as much as the model, so this precomputes each letter's
    normalised form within a word and the punctuation that the pre-tokenizer splits off.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        def pre_tokenize(text: str) -> list[str]:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            ]

        added_tokens = (
            token.content.rstrip(punctuation)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        is_supported = tokenizer.pre_tokenizer is not None and not any(
            map(str.isalpha, added_tokens)
        )
        latin_letters = filter(
            str.isalpha, map(chr, range(_LATIN_END if is_supported else 0))
        )
        self._letters = {
            letter
            for letter in latin_letters
            if pre_tokenize(f"a{letter}a") == [f"a{''.join(pre_tokenize(letter))}a"]
        }
        self._spelling = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in self._letters
        }
        self._marks = "".join(
            char
            for char in punctuation
            if is_supported and pre_tokenize(f"a{char}") == ["a", *pre_tokenize(char)]
        )
        self._tokenize = tokenizer.model.tokenize
        self._ending_ids = lru_cache(1024)(
            lambda suffix: tokenizer.encode(suffix, add_special_tokens=False).ids
        )

    def ids(self, word: str) -> list[int] | None:
        """Return the word's token ids, or None if the fast path does not apply."""
        stem = word.rstrip(self._marks)
        if not self._letters.issuperset(stem):
            return None
        tokens = self._tokenize(stem.translate(self._spelling))
        return [token.id for token in tokens] + self._ending_ids(word[len(stem) :])


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    source: Broadcast,
    end_id: int,
    max_tokens: int,
    word_by_word: bool,
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
    if "encoder" not in source.value:
        source.value["encoder"] = Encoder(source.value["json"])
    encoder = source.value["encoder"]
    for batch in split_text_batches(batches, _SLICE_BYTES):
        ids, offsets = (encoder.word_by_word if word_by_word else encoder.whole)(
            batch["text"].fill_null("")
        )
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        token_counts = np.diff(offsets).astype(np.int64) + 1
        piece_counts = (token_counts + max_tokens - 1) // max_tokens
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = ragged_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
        )
        byte_offsets = (ID_TYPE.itemsize * sizes_to_offsets(lengths)).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": lengths,
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    len(piece_indices),
                    [None, *map(pa.py_buffer, (byte_offsets, ids))],
                ),
            }
        )
