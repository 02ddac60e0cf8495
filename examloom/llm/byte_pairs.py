"""A byte-level BPE vocabulary that encodes text to token ids and decodes token ids to bytes."""

import base64
import heapq
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from examloom.llm.batches import expand_pieces, dictionary_encode_pieces

# The split pattern of the GPT-2 family of vocabularies. Each match is a pre-token; merges never cross its boundaries.
PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pre-tokens up to this many bytes are merged as a vectorised batch, with one merge per pre-token in each pass.
_LOCKSTEP_BYTES = 64
_NO_MERGE = 1 << 30


class PreTokenizer:
    """Splits text into pre-tokens using the split pattern.

    Regex engines support different Unicode versions and disagree on whether the newest characters are letters or
    digits. Models are served with tiktoken, so those characters are matched as placeholders of the class it assigns.
    """

    def __init__(self) -> None:
        characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
        byte_ranks = {bytes([byte]): byte for byte in range(256)}
        self._stand_ins = {}
        for pattern, placeholder in ((r"\p{L}+", "x"), (r"\p{N}+", "0")):
            encoding = tiktoken.Encoding(
                pattern, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
            )
            tiktoken_matches = set(
                encoding.decode(encoding.encode_ordinary(characters))
            )
            mismatches = tiktoken_matches.symmetric_difference(
                "".join(regex.findall(pattern, characters))
            )
            self._stand_ins |= {
                ord(char): placeholder if char in tiktoken_matches else "#"
                for char in mismatches
            }
        self._may_be_disputed = re.compile(
            f"[{chr(min(self._stand_ins, default=0x10FFFF))}-\U0010ffff]"
        )

    def __call__(self, text: str) -> list[str]:
        if not self._may_be_disputed.search(text):
            return PRE_TOKEN_PATTERN.findall(text)
        return [
            text[slice(*match.span())]
            for match in PRE_TOKEN_PATTERN.finditer(text.translate(self._stand_ins))
        ]


class BytePairVocabulary:
    """Maps byte strings to ranks. A rank is both the token's id and the priority of the merge that produces it."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self.pre_tokenize = PreTokenizer()
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(merges)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    @classmethod
    def load(cls, path: str | Path) -> "BytePairVocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode each text as token ids, merging each distinct pre-token only once."""
        pre_tokens, indices = dictionary_encode_pieces(map(self.pre_tokenize, texts))
        return expand_pieces(
            indices, self._merge([pre_token.encode() for pre_token in pre_tokens])
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or to null if the list is null or contains an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        tokens = pa.ListArray.from_arrays(
            offsets,
            self.tokens.take(pc.if_else(in_range, flat_ids, None)),
            mask=ids.is_null(),
        )
        return pc.binary_join(tokens, b"")

    def _merge(self, pre_tokens: Sequence[bytes]) -> pa.ListArray:
        indices, ids, short_pre_tokens = [], [], {}
        for index, pre_token in enumerate(pre_tokens):
            token_id = self._ranks.get(pre_token)
            if token_id is None and len(pre_token) <= _LOCKSTEP_BYTES:
                short_pre_tokens[index] = pre_token
            else:
                ids += (
                    self._merge_by_heap(pre_token) if token_id is None else [token_id]
                )
                indices += [index] * (len(ids) - len(indices))
        indices, ids = np.hstack(
            [
                np.array([indices, ids], np.int32),
                *self._merge_in_lockstep(short_pre_tokens),
            ],
            dtype=np.int32,
        )
        offsets = np.append(0, np.bincount(indices).cumsum())
        return pa.ListArray.from_arrays(
            offsets, ids[np.argsort(indices, kind="stable")]
        )

    def _merge_in_lockstep(
        self, pre_tokens: Mapping[int, bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply each pre-token's lowest-rank merge per pass, yielding the indices and token ids of fully merged ones."""
        ids = self._byte_ids[np.frombuffer(b"".join(pre_tokens.values()), np.uint8)]
        indices = np.fromiter(pre_tokens, np.int32)
        lengths = np.fromiter(map(len, pre_tokens.values()), np.int64)
        while len(indices):
            ends = lengths.cumsum()
            ranks = self._merged[self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))]
            ranks[ends - 1] = _NO_MERGE
            rank, position = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), ends - lengths),
                1 << 32,
            )
            has_merge = rank < _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            yield np.repeat(indices[~has_merge], lengths[~has_merge]), ids[~keep_mask]
            ids[position[has_merge]] = rank[has_merge]
            keep_mask[position[has_merge] + 1] = False
            ids = ids[keep_mask]
            indices = indices[has_merge]
            lengths = lengths[has_merge] - 1

    def _merge_by_heap(self, pre_token: bytes) -> list[int]:
        """Apply the same merges as `_merge_in_lockstep` to a single pre-token of any length, in O(n log n) time."""
        size = len(pre_token)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = {start + 1: start for start in range(size)}
        heap = []

        def push_candidate(start: int | None, middle: int, end: int | None) -> None:
            if (
                start is not None
                and end is not None
                and (rank := self._ranks.get(pre_token[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size - 1):
            push_candidate(start, start + 1, start + 2)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), start, end)
                push_candidate(start, end, end_by_start.get(end))
        return [
            self._ranks[pre_token[start:end]] for start, end in end_by_start.items()
        ]
