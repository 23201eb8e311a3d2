"""Synthetic text generators and edge-case documents that every operator must handle."""

import random

# The extra column names deliberately collide with names the operators use internally.
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, `key` int, `row` int, found int, `a.b` int, score int, ranges int"


def generate_words(count, seed):
    """Return ``count`` distinct words that are unique to ``seed``."""
    return [f"w{seed}x{i}" for i in range(count)]


def generate_prose(count, seed):
    """Return ``count`` distinct words in sentences of 3 to 12 words (the last may be shorter)."""
    rng = random.Random(seed)
    remaining = generate_words(count, seed)
    sentences = []
    while remaining:
        sentence = [
            remaining.pop() for _ in range(min(rng.randint(3, 12), len(remaining)))
        ]
        sentences.append(" ".join(sentence).capitalize() + ".")
    return " ".join(sentences)


def documents(*pairs):
    """Build rows matching ``DOCUMENT_SCHEMA`` from ``(doc_id, text)`` pairs."""
    return [(doc_id, text, "en", 1, 2, None, 4, 5, 6) for doc_id, text in pairs]


VERY_LONG_TEXT = generate_prose(150_000, "long")

EDGE_CASE_DOCUMENTS = documents(
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "Ünï\0cödé 😀 İ"),
    (905, VERY_LONG_TEXT),
    (906, "x" * 70_000),
    (907, generate_prose(60, "twice")),
    (907, generate_prose(60, "twice")),
    (908, generate_prose(60, "one")),
    (908, generate_prose(60, "other")),
    (None, generate_prose(60, "nameless")),
    (None, None),
)
