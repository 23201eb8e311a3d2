"""Tests for removing duplicate lines, paragraphs and passages."""

import random

import pyarrow as pa
import pytest

from tableferry.llm import jobs
from tableferry.llm.repeats import remove_duplicate_spans, deduplicate_passages
from tableferry.llm.units import DedupUnits, hash_units
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    DOCUMENT_SCHEMA,
    VERY_LONG_TEXT,
    documents,
    generate_prose,
    generate_words,
)
from tests.support import to_multiset, read_records

PASSAGE = generate_prose(60, "passage")


@pytest.fixture
def cut(frame):
    def deduplicate_texts(texts, *args):
        result = sorted(
            remove_duplicate_spans(
                frame("doc_id long, text string", *enumerate(texts)), *args
            ).collect()
        )
        assert [
            remove_spans(text, row.removed) for text, row in zip(texts, result)
        ] == [row.text for row in result]
        return [row.text for row in result]

    return deduplicate_texts


def remove_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def wrap_words(words, width):
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def test_line_deduplication_matches_reference_implementation(cut):
    rng, seen, expected = random.Random(5), set(), []
    lines = [
        rng.choice([" ", " \t"]).join(rng.choices("éÉb😀", k=rng.randint(1, 4)))
        for _ in range(400)
    ]
    texts = [lines[start : start + 5] for start in range(0, 400, 5)]
    for text in texts:
        expected.append([])
        for line in text:
            unit = tuple(line.lower().split())
            if len(unit) < 2 or unit not in seen:
                expected[-1].append(line)
            seen.add(unit)
    assert cut(
        list(map("\n".join, texts)), DedupUnits(min_words=2, passages=False)
    ) == list(map("\n".join, expected))


def test_whole_lines_use_separate_minimum_word_count(cut):
    footer = "Sign up for our weekly letter."
    texts = [
        f"Hi there\n{footer}\n{PASSAGE}",
        f"Hi there\n{footer}\nSee {PASSAGE} here",
        f"It said: {footer} Odd.",
    ]
    assert cut(texts, DedupUnits(min_line_words=3)) == [
        texts[0],
        "Hi there\nSee here",
        texts[2],
    ]
    with pytest.raises(ValueError, match="at least one word"):
        DedupUnits(min_line_words=0)


def test_paragraph_mode_compares_whole_paragraphs(cut):
    texts = ["a b\nc d\n\nown one", "own two\n \nA  b c d\n\na b\nown three"]
    assert cut(texts, DedupUnits(2, paragraphs=True, passages=False)) == [
        texts[0],
        "own two\n \na b\nown three",
    ]


def test_removes_duplicate_passages_at_any_position_and_keeps_short_duplicates(cut):
    unpunctuated = " ".join(generate_words(80, "run"))
    first, inline, multiline, standalone, self_repeating, short, run_on = cut(
        [
            f"Thanks for reading.\nIt begins {PASSAGE} and goes on {unpunctuated} to the end.",
            f"Before 😀 it {PASSAGE} after it.",
            "Head\n" + PASSAGE.replace(". ", ".\n") + "\n\nFoot",
            PASSAGE,
            f"{generate_prose(30, 'own')}\nBetween.\n{generate_prose(30, 'own')}",
            f"Thanks for reading.\n{generate_prose(90, 'clean')}",
            f"Quoted: {unpunctuated} they said.",
        ]
    )
    assert PASSAGE in first and unpunctuated in first
    assert (inline, multiline, standalone) == (
        "Before 😀 it after it.",
        "Head\n\nFoot",
        "",
    )
    assert (self_repeating, short) == (
        f"{generate_prose(30, 'own')}\nBetween.",
        f"Thanks for reading.\n{generate_prose(90, 'clean')}",
    )
    assert (
        run_on.startswith("Quoted: ")
        and run_on.endswith(" they said.")
        and len(run_on.split()) < 25
    )


def test_detects_51_word_duplicates_regardless_of_sentence_boundaries(cut):
    rng = random.Random(13)
    source = [
        word + "." * (rng.random() < 0.06) for word in generate_words(6000, "source")
    ]
    excerpts = [
        f"Own{start}. {' '.join(source[start : start + 51])} Own{start}."
        for start in range(0, 5900, 59)
    ]
    first, *rest = cut([" ".join(source), *excerpts])
    assert (
        first == " ".join(source) and max(len(text.split()) for text in rest) <= 53 - 25
    )


def test_removes_duplicate_passages_regardless_of_line_wrapping(cut):
    words = [
        word + "." * (i % 15 == 14)
        for i, word in enumerate(generate_words(60, "wrapped"))
    ]
    assert cut([wrap_words(words, width) for width in (60, 12, 7, 1)]) == [
        " ".join(words),
        "",
        "",
        "",
    ]


@pytest.mark.parametrize("full_stops", [0, 0.06])
def test_detects_51_word_duplicates_when_both_copies_are_wrapped(cut, full_stops):
    rng = random.Random(14)
    source = [
        word + "." * (rng.random() < full_stops)
        for word in generate_words(6000, "source")
    ]
    excerpts = [
        wrap_words(source[start : start + 51], rng.randint(5, 20))
        for start in range(0, 5900, 59)
    ]
    first, *rest = cut([wrap_words(source, 11), *excerpts])
    assert (
        first == wrap_words(source, 11)
        and max(len(text.split()) for text in rest) <= 51 - 25
    )


def test_repetitive_text_yields_few_units_and_collapses_to_one_occurrence(cut):
    text = "Buy it now. " * 5000
    (units,) = hash_units([pa.record_batch({"key": [1], "text": [text]})], DedupUnits())
    assert len(units) < 10 and cut([text]) == ["Buy it now."]


def test_detects_duplicate_passages_of_any_single_repeated_word(cut):
    texts = [
        f"{copy} {f'{word} ' * 60}{copy}"
        for copy in ("first", "second")
        for word in generate_words(20, "stutter")
    ]
    assert cut(texts)[20:] == ["second second"] * 20


def test_keeps_passage_in_top_ranked_document(frame):
    docs_df = frame(
        "name string, body string, tier int",
        ("a", PASSAGE, None),
        ("b", PASSAGE, 2),
        ("c", PASSAGE, 1),
    )
    assert to_multiset(
        deduplicate_passages(
            docs_df, rank_by=["tier"], id_column="name", text_column="body"
        )
    ) == {("c", PASSAGE, 1): 1}


def test_edge_case_rows_pass_through_unchanged(frame):
    ending = ". ".join(VERY_LONG_TEXT.split(". ")[-20:])
    docs_df = frame(
        DOCUMENT_SCHEMA,
        *EDGE_CASE_DOCUMENTS,
        *documents((990, f"Own words.\n{ending}"), (None, generate_prose(60, "one"))),
    )
    assert to_multiset(deduplicate_passages(docs_df)) == to_multiset(
        EDGE_CASE_DOCUMENTS + documents((990, "Own words."))
    )


def test_empty_input_returns_no_rows(frame):
    assert remove_duplicate_spans(frame(DOCUMENT_SCHEMA)).collect() == []


def test_every_removed_span_occurs_earlier_in_corpus(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_records(medium_dir, "documents")
    }
    seen_text = ""
    result = sorted(jobs.cut_repeated_passages(spark, medium_dir).collect())
    assert (
        len(result) == len(texts)
        and 50 < sum(bool(row.removed) for row in result) < 300
    )
    for row in result:
        text = texts[row.doc_id]
        assert (row.text, row.n_removed_chars) == (
            remove_spans(text, row.removed),
            len(text) - len(row.text),
        )
        seen_text += " ".join(text.lower().split()) + "\n"
        for start, end in row.removed:
            prefix = " ".join(text[start:end].lower().split()[:25])
            assert seen_text.find(prefix) < seen_text.rfind(prefix)
