"""Tests for word tokenization, word hashing and size-limited batching."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm.batches import slice_by_size, iter_sorted_groups
from tableferry.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Words

PATTERNS = {
    WHITE_SPACE: rb"[^\x20\x09-\x0D]+",
    NOT_ALPHANUMERIC: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aaaaaAAb\0 \n\v\x1c_1É😀", max_size=40), max_size=5),
    st.sampled_from(list(PATTERNS)),
)
def test_tokenization_matches_regex_and_only_equal_words_share_hashes(
    texts, separators
):
    actual = Words([text.encode() for text in texts], separators)
    expected = [
        re.findall(PATTERNS[separators], text.encode().lower()) for text in texts
    ]
    all_words = [word for text_words in expected for word in text_words]
    assert actual.counts.tolist() == list(map(len, expected))
    assert [actual.run(i, 1) for i in range(len(actual))] == [
        [word] for word in all_words
    ]
    assert (
        len(set(zip(all_words, actual.hashes)))
        == len(set(all_words))
        == len(set(actual.hashes))
    )


def test_every_byte_of_long_word_affects_hash():
    variants = [b"a" * i + b"b" + b"a" * (99 - i) for i in range(100)]
    assert len(set(Words(variants).hashes)) == 100


def test_slices_respect_size_limit_unless_single_element_exceeds_it():
    sizes = np.array([4, 6, 0, 1, 50, 10, 3])
    assert [
        sizes[batch_slice].tolist() for batch_slice in slice_by_size(sizes, 10)
    ] == [[4, 6, 0], [1], [50], [10], [3]]


def test_groups_can_span_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [group["k"].to_pylist() for group in iter_sorted_groups(batches, ["k"])] == [
        [1, 1],
        [2, 2, 2],
        [3],
    ]
