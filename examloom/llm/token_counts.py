"""Count tokens under a unigram model using dynamic programming over a trie.

The best segmentation of a pre-token's first i characters doesn't depend on the characters that follow. The distinct
pre-tokens in a batch of documents are therefore inserted into a trie, and the Viterbi forward score is computed once
per node. The token counts at the terminal nodes are then summed per document. No shuffle is needed.
"""

from collections.abc import Iterable, Iterator, Mapping
from math import log
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from examloom.llm.batches import (
    LARGE_SLICE_BYTES,
    to_numpy_views,
    map_slices,
    dictionary_encode_pieces,
)
from examloom.llm.documents import pack_row, text_or_empty, unpack_row

# SentencePiece's space marker, and its log probability penalty for unknown characters relative to the rarest piece.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# A cost is packed into one integer: negative log probability in millionths in the high bits, token count in the low
# bits. This keeps sums exact, and the minimum cost is the most likely segmentation, with ties going to fewer tokens.
_PRECISION, _COUNT_BITS = 1_000_000, 32


class UnigramModel:
    """A vocabulary of pieces and their log probabilities. Unknown characters fall back to one token per byte."""

    def __init__(self, log_probabilities: Mapping[str, float]) -> None:
        self.log_probabilities = dict(log_probabilities)
        self._unknown = min(log_probabilities.values()) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:length]
            for piece in log_probabilities
            for length in range(len(piece))
        }

    @classmethod
    def load(cls, path: str | Path) -> "UnigramModel":
        """Load the vocabulary from a SentencePiece model file.

        BPE models store ranks as scores, so their pieces are assigned probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id) for piece_id in ids
        }
        if not all(score.is_integer() for score in scores.values()):
            return cls(scores)
        total = sum(1 / rank for rank in range(1, len(scores) + 1))
        return cls({piece: -log(rank * total) for rank, piece in enumerate(scores, 1)})

    def endings(self, text: str) -> tuple[str, list[tuple[int, int]]]:
        """Return the longest suffix that is a proper prefix of a piece, and (length, cost) per possible final piece."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = [
            (len(s), _pack_cost(self.log_probabilities[s], 1))
            for s in suffixes[:-1]
            if s in self.log_probabilities
        ]
        if text[-1] not in self.log_probabilities:
            candidates.append((1, _pack_cost(self._unknown, len(text[-1].encode()))))
        return next(s for s in suffixes if s in self._beginnings), candidates


class Trie:
    """A trie of sorted, distinct strings, stored in depth-first order.

    Each string adds one branch: the length of its common prefix with the previous string, and one new node per
    remaining character. The branch ends at the string's terminal node.
    """

    def __init__(self, sorted_strings: Iterable[str]) -> None:
        self.branches: list[tuple[int, str]] = []
        previous = ""
        for string in sorted_strings:
            prefix_length = 0
            for char, previous_char in zip(string, previous):
                if char != previous_char:
                    break
                prefix_length += 1
            self.branches.append((prefix_length, string[prefix_length:]))
            previous = string

    def terminal_costs(self, model: UnigramModel) -> Iterator[int]:
        """Yield the cost of each string's best segmentation, keeping only the scores along the current path."""
        costs, contexts, cache = [0], [""], {}
        for prefix_length, characters in self.branches:
            del costs[prefix_length + 1 :], contexts[prefix_length + 1 :]
            for character in characters:
                suffix = contexts[-1] + character
                context, candidates = cache.get(suffix) or cache.setdefault(
                    suffix, model.endings(suffix)
                )
                costs.append(
                    min([costs[-length] + cost for length, cost in candidates])
                )
                contexts.append(context)
            yield costs[-1]


def count_tokens(documents: DataFrame, model: UnigramModel) -> DataFrame:
    """Add `n_pre_tokens`, plus the `n_tokens` and `log_probability` of the most likely segmentation of `text`.

    As in SentencePiece, a pre-token begins at each space and at the start of the text, prefixed with the space marker.
    Ties go to the segmentation with the fewest tokens. Returns one row per input row; null or empty text gives zeros.
    """
    counts = map_slices(
        lambda texts: _count_batch_tokens(texts, model),
        text_or_empty(),
        "struct<n_pre_tokens: long, n_tokens: long, log_probability: double>",
        LARGE_SLICE_BYTES,
    )
    names = ("n_pre_tokens", "n_tokens", "log_probability")
    return unpack_row(
        pack_row(documents, counted=counts),
        **{name: F.col("counted")[name] for name in names},
    )


def _count_batch_tokens(
    texts: pa.StringArray, model: UnigramModel
) -> list[tuple[int, int, float]]:
    words, word_ids = dictionary_encode_pieces(
        text.split(" ") if text else () for text in texts.to_pylist()
    )
    order = sorted(range(len(words)), key=words.__getitem__)
    costs = Trie(SPACE_MARKER + words[word_id] for word_id in order).terminal_costs(
        model
    )
    word_costs = np.empty((len(words), 2), np.int64)
    word_costs[order] = np.fromiter(
        (divmod(cost, 1 << _COUNT_BITS) for cost in costs), (np.int64, 2), len(words)
    )
    totals = [
        (len(ids), *word_costs.take(ids, axis=0).sum(axis=0).tolist())
        for ids in to_numpy_views(word_ids)
    ]
    return [
        (n_pre_tokens, n_tokens, -neg_log_prob / _PRECISION)
        for n_pre_tokens, neg_log_prob, n_tokens in totals
    ]


def _pack_cost(log_probability: float, n_tokens: int) -> int:
    return (round(-log_probability * _PRECISION) << _COUNT_BITS) + n_tokens
