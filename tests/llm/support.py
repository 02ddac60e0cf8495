"""Helpers for building small synthetic test corpora."""

import random

from examloom.sources.small import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = (
    "an",
    "ble",
    "de",
    "en",
    "er",
    "ha",
    "in",
    "ly",
    "mo",
    "nd",
    "on",
    "re",
    "st",
    "th",
    "tion",
    "ou",
)


def random_words(count, seed):
    """Generate synthetic words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(count, seed):
    """Generate a single line of synthetic words."""
    return " ".join(random_words(count, seed))


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) pairs."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)
