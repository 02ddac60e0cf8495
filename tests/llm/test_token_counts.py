"""Tests comparing token counts with a separate Viterbi pass per pre-token and with the `tokenizers` library."""

from functools import cache

from pyspark.sql import functions as F
from tokenizers.models import Unigram

from examloom.llm.documents import get_vocabulary_path
from examloom.llm.queries import SENTENCEPIECE_MODEL_FILE, unigram_token_counts
from examloom.llm.token_counts import (
    SPACE_MARKER,
    UNKNOWN_PENALTY,
    Trie,
    UnigramModel,
    count_tokens,
)
from tests.llm.support import create_documents_df
from tests.support.compare import rows_of, values

PIECE_SCORES = {
    SPACE_MARKER: -1.0,
    "a": -2.0,
    "b": -2.0,
    "c": -5.0,
    "ab": -4.0,
    "bc": -3.0,
    f"{SPACE_MARKER}abc": -9.0,
}


def test_shared_prefixes_are_stored_and_scored_once():
    trie = Trie(["ab", "abc", "abd", "b"])
    assert trie.branches == [(0, "ab"), (2, "c"), (2, "d"), (0, "b")]
    model = UnigramModel(PIECE_SCORES)
    expected_costs = [
        cost
        for pre_token in ("ab", "abc", "abd", "b")
        for cost in Trie([pre_token]).terminal_costs(model)
    ]
    assert list(trie.terminal_costs(model)) == expected_costs


def test_count_tokens_handles_known_examples_and_edge_cases(spark):
    rows = [
        (1, "abc"),
        (2, "ab"),
        (2, "ab"),
        (3, "a  é"),
        (4, None),
        (5, ""),
        (6, "ab" * 100_000),
        (None, "abc ab"),
    ]
    documents_df = create_documents_df(spark, rows).withColumns(
        {"n_tokens": F.lit("x"), "counted": F.lit(7)}
    )
    counts_df = count_tokens(documents_df, UnigramModel(PIECE_SCORES))
    assert values(
        counts_df, "doc_id", "n_pre_tokens", "n_tokens", "log_probability", "counted"
    ) == [
        *[
            (1, 1, 3, -6.0, 7),
            (2, 1, 2, -5.0, 7),
            (2, 1, 2, -5.0, 7),
            (3, 3, 6, -14.0 - UNKNOWN_PENALTY, 7),
        ],
        *[
            (4, 0, 0, 0.0, 7),
            (5, 0, 0, 0.0, 7),
            (6, 1, 100_001, -400_001.0, 7),
            (None, 2, 5, -11.0, 7),
        ],
    ]
    assert (
        rows_of(count_tokens(documents_df.limit(0), UnigramModel(PIECE_SCORES))) == []
    )


def test_full_corpus_matches_tokenizers_unigram_model(spark, corpus_dir, stored):
    piece_scores = UnigramModel.load(
        get_vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    ).log_probabilities
    min_score = min(piece_scores.values())
    fallback_pieces = [
        (piece, min_score)
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    reference_model = Unigram(
        [*fallback_pieces, *piece_scores.items()], unk_id=0, byte_fallback=True
    )
    count_word_tokens = cache(
        lambda word: len(reference_model.tokenize(SPACE_MARKER + word))
    )

    documents = values(stored("documents"), "doc_id", "text")
    expected = {
        doc_id: sum(map(count_word_tokens, text.split(" "))) if text else 0
        for doc_id, text in documents
    }
    assert (
        dict(values(unigram_token_counts(spark, corpus_dir), "doc_id", "n_tokens"))
        == expected
    )
