"""Tests for token chunks against the reference tokenizer, and sequence packing against its constraints and a lower bound."""

import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tableferry.llm import jobs
from tableferry.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from tableferry.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.texts import EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA
from tests.support import to_multiset, read_records

WORD_TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_TOKENIZER = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def reference_token_chunks(docs, tokenizer_path, max_tokens):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text, *_ in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, piece_index, start, len(ids[start : start + max_tokens]), ids[
                start : start + max_tokens
            ].tobytes()


def count_valid_sequences(assignments, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    for lengths in sequences.values():
        assert np.less_equal(
            (sum(lengths), len(lengths), np.square(lengths).sum()), capacity.limits
        ).all()
    return len(sequences)


def test_per_word_encoding_matches_full_text_after_cache_eviction():
    rng = random.Random(7)
    encoder = Encoder(WORD_TOKENIZER.read_text(encoding="utf-8"), remembered_words=20)
    fragments = [
        *" \t\n\v\f\r\x1c\x85\xa0\0'.,Σİß😀7",
        "e\u0301",
        "\u0301",
        "'s",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for _ in range(30):
        texts = pa.array(
            ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20)]
        )[3:]
        assert all(
            map(np.array_equal, encoder.word_by_word(texts), encoder.whole(texts))
        )


def test_per_word_encoding_matches_full_text_for_latin_letters_and_punctuation():
    rng = random.Random(12)
    encoder = Encoder(WORD_TOKENIZER.read_text(encoding="utf-8"))
    letters = [chr(code_point) for code_point in range(0x41, 0x260)]
    stems = [*letters, *("".join(rng.choices(letters, k=3)) for _ in range(5000))]
    texts = pa.array(
        [stem + "".join(rng.choices(punctuation, k=rng.randrange(3))) for stem in stems]
    )
    assert all(map(np.array_equal, encoder.word_by_word(texts), encoder.whole(texts)))


def test_packing_round_trip_preserves_all_pieces(frame):
    docs = [
        (1, "Two  spaces,\na break and 😀. " * 9),
        (2, None),
        (3, "short"),
        (3, "short"),
        (None, ""),
    ]
    docs_df = frame("doc_id long, text string", *docs)
    pieces = tokenize_into_pieces(docs_df, str(BYTE_TOKENIZER), end_id=1, max_tokens=16)
    unpacked = [
        (doc_id, ids.tobytes())
        for row in assemble_sequences(
            pack_pieces(pieces, SequenceCapacity(16))
        ).collect()
        for doc_id, ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        )
    ]
    assert to_multiset(unpacked) == to_multiset(
        (piece[0], piece[-1])
        for piece in reference_token_chunks(docs, BYTE_TOKENIZER, 16)
    )


def test_packing_is_near_optimal_on_corpus_with_edge_cases(spark, frame, small_dir):
    docs = [
        (row["doc_id"], row["text"], *EDGE_CASE_DOCUMENTS[0][2:])
        for row in read_records(small_dir, "documents")
    ] + EDGE_CASE_DOCUMENTS
    plan = jobs.build_packing_plan(frame(DOCUMENT_SCHEMA, *docs)).collect()
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_token_chunks(docs, WORD_TOKENIZER, 4096)
    ]
    assert to_multiset(row[:5] for row in plan) == to_multiset(expected)
    n_sequences = count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in plan], SequenceCapacity()
    )
    assert n_sequences <= math.ceil(sum(row.length for row in plan) / 4096) + 1


@pytest.mark.parametrize("choose_by", ["residual_norm", "dot_product"])
@pytest.mark.parametrize(
    "limits", [(100, 512, 10_000), (100, 3, 10_000), (100, 512, 2600), (100, 5, 3000)]
)
def test_best_fit_respects_capacity_limits_with_high_utilization(limits, choose_by):
    lengths = np.sort(np.random.default_rng(8).integers(1, 51, 600))[::-1]
    capacity = SequenceCapacity(*limits, weights=(1, 1, 1), choose_by=choose_by)
    n_sequences = count_valid_sequences(
        zip(*pack_best_fit(lengths, capacity), lengths), capacity
    )
    assert n_sequences <= 1.35 * max(
        np.array([lengths.sum(), len(lengths), (lengths**2).sum()]) / limits
    )


@pytest.mark.parametrize("choose_by", ["residual_norm", "dot_product"])
def test_weights_determine_sequence_assignment(choose_by):
    lengths = np.array([70, 40, 40, 10])
    assert pack_best_fit(
        lengths, SequenceCapacity(100, weights=(1, 0, 0), choose_by=choose_by)
    )[0].tolist() == [0, 1, 1, 1]
    assert pack_best_fit(
        lengths, SequenceCapacity(100, weights=(0, 0, 1), choose_by=choose_by)
    )[0].tolist() == [0, 1, 1, 0]


def test_distributes_duplicate_rows_across_groups_and_preserves_other_columns(frame):
    pieces = frame(
        "length int, `group` int, number int, `offset` string",
        *[(3, 1, 2, "old")] * 400,
        (None,) * 4,
    )
    packed = pack_pieces(pieces, SequenceCapacity(9), group_pieces=50).collect()
    assert to_multiset(row[:3] for row in packed) == {
        (3, 1, 2): 400,
        (None, None, None): 1,
    }
    assert len({row.sequence_id >> 32 for row in packed}) == 9
    assert (
        count_valid_sequences(
            [(row.sequence_id, row.offset, row.length or 0) for row in packed],
            SequenceCapacity(9),
        )
        < 143
    )


def test_rejects_piece_exceeding_attention_capacity(frame):
    with pytest.raises(ValueError, match="between 0 and 7"):
        pack_pieces(frame("length int", (8,)), SequenceCapacity(10, attention=50))


def test_empty_input_produces_no_sequences(frame):
    assert jobs.build_packing_plan(frame(DOCUMENT_SCHEMA)).collect() == []
