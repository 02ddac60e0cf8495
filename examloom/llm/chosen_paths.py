"""Candidate generation for set similarity joins, by recursively splitting buckets on sampled tokens.

Implements the method of Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Every set is
embedded as a fixed number of MinHash tokens. A bucket samples 1 / threshold token positions, and sets that share the
token at a sampled position are assigned to the same child bucket. A similar pair is therefore expected to collide on
at least one path, while dissimilar pairs are separated. Splitting stops once a bucket is small, or so dense that most
of its pairs are similar anyway. Runs are repeated until a pair at the threshold is found with the target recall.

Spark splits each bucket until it fits in a single task, which performs the remaining splits locally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examloom.frames import union_all
from examloom.llm.batches import flat_map, map_slices
from examloom.llm.documents import checkpoint, deterministic_uniform

NUM_MINHASHES = 128
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(1 << 32, size=NUM_MINHASHES, dtype=np.uint32) | 1
)
_SHINGLES_PER_PASS = 1024
# A bucket is dense if the mean similarity of a sample of about this size reaches this fraction of the threshold.
_DENSITY_SAMPLE, _DENSE = 64, 0.9
# Target recall for the task-local part of a run, which is repeated until it is reached.
_LOCAL_RECALL = 0.99


def compute_minhash(shingles: np.ndarray) -> tuple[bytes, bytes]:
    """Compute the MinHash `tokens` (four bytes each) and `sketch` (one byte per token) of a non-empty set."""
    keys = (shingles >> 32).astype(np.uint32) | 1
    offsets = range(0, len(keys), _SHINGLES_PER_PASS)
    tokens = np.min(
        [
            np.outer(keys[i : i + _SHINGLES_PER_PASS], _HASH_MULTIPLIERS).min(axis=0)
            for i in offsets
        ],
        axis=0,
    )
    return (
        tokens.tobytes(),
        (tokens * _HASH_MULTIPLIERS >> 24).astype(np.uint8).tobytes(),
    )


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = min_labels[min_labels]
    return labels


@dataclass(frozen=True)
class ChosenPathSearch:
    """Searches for pairs with a Jaccard similarity of at least `threshold`.

    `recall` is the estimated probability of finding a pair exactly at the threshold. A task processes buckets
    of up to `task_sets` sets, and compares all pairs of sketches in buckets of up to `brute_force_sets`.
    """

    threshold: float = 0.8
    recall: float = 0.999_999
    brute_force_sets: int = 250
    task_sets: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    def runs_needed(self, depth: int, recall: float, bucket_recall: float = 1.0) -> int:
        """Return the runs of this depth needed to reach `recall` for a pair at the threshold, even with low token overlap."""
        match_prob = max(self.threshold - 2 * self._deviation, self.threshold / 2)
        num_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        run_recall = bucket_recall
        for _ in range(depth):
            run_recall = 1 - (1 - match_prob * run_recall) ** num_branches * (
                1 - extra_branch_prob * match_prob * run_recall
            )
        return (
            1 if run_recall >= recall else ceil(log(1 - recall) / log(1 - run_recall))
        )

    def search_bucket(
        self, path: pa.Scalar, members: pa.ListScalar
    ) -> tuple[np.ndarray, np.ndarray]:
        """Continue a run within a single task, repeating it as often as the maximum depth reached requires.

        Returns (leader ids, member ids), listing each matched member once. The leader is its component's first member.
        """
        ids = members.values.field("set").to_numpy()
        sketches = _to_sketch_matrix(members.values.field("sketch"))
        labels = np.arange(len(ids))
        runs = 0
        max_depth = 0
        while runs < self.runs_needed(max_depth, _LOCAL_RECALL):
            runs += 1
            for depth, indices in self._leaves(sketches, hash((path.as_py(), runs))):
                max_depth = max(max_depth, depth)
                if len(indices) > 1 and np.ptp(labels[indices]):
                    for group in self._alike(indices, sketches):
                        merge_mask = np.bincount(labels[group], minlength=len(ids)) > 0
                        labels[merge_mask[labels]] = merge_mask.argmax()
        has_match = np.bincount(labels)[labels] > 1
        return ids[labels[has_match]], ids[has_match]

    def is_dense(self, sample: np.ndarray) -> bool:
        """Check whether a bucket's sampled sketches are so similar that splitting would barely separate them."""
        count = len(sample)
        return bool(
            _estimate_similarities(sample).sum() - count
            >= _DENSE * self.threshold * count * (count - 1)
        )

    def _leaves(
        self, sketches: np.ndarray, root: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the depth and row indices of each leaf bucket in a single run."""
        buckets = [(0, root, np.arange(len(sketches)))]
        while buckets:
            depth, path, indices = buckets.pop()
            if len(indices) <= self.brute_force_sets:
                yield depth, indices
                continue
            rng = np.random.default_rng(path % 2**64)
            if self.is_dense(sketches[rng.permutation(indices)[:_DENSITY_SAMPLE]]):
                yield depth, indices
                continue
            for position in rng.integers(
                NUM_MINHASHES, size=int(1 / self.threshold + rng.random())
            ).tolist():
                tokens = sketches[indices, position]
                children = np.split(
                    indices[np.argsort(tokens, kind="stable")],
                    np.bincount(tokens).cumsum()[:-1],
                )
                buckets += [
                    (depth + 1, hash((path, position, token)), child)
                    for token, child in enumerate(children)
                ]

    def _alike(self, indices: np.ndarray, sketches: np.ndarray) -> list[np.ndarray]:
        """Return a leaf bucket's candidate groups: the whole bucket if dense, else components of similar sketches."""
        if len(indices) > self.brute_force_sets:
            return [indices]
        labels = label_components(
            _estimate_similarities(sketches[indices])
            >= self.threshold - 6 * self._deviation
        )
        return [
            indices[labels == label]
            for label in np.flatnonzero(np.bincount(labels) > 1)
        ]

    @property
    def _deviation(self) -> float:
        """The standard deviation of the fraction of matching tokens for a pair at the threshold."""
        return sqrt(self.threshold * (1 - self.threshold) / NUM_MINHASHES)


def build_candidate_groups(sets: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Assign sets (`set`, `tokens`, `sketch`) to candidate groups, so that similar sets share a `leader`.

    Each set produces at most one row per leaf bucket it reaches; pairs are never enumerated.
    """
    sets, candidates, runs, depth = sets.select("set", "tokens", "sketch"), [], 0, 1
    while runs < (
        required_runs := search.runs_needed(depth, search.recall, _LOCAL_RECALL)
    ):
        roots = F.array(
            *(
                F.xxhash64(F.lit(search.seed), F.lit(run))
                for run in range(runs, required_runs)
            )
        )
        levels = list(
            _iter_level_candidates(
                sets, sets.withColumn("path", F.explode(roots)), search
            )
        )
        candidates, runs, depth = (
            candidates + levels,
            required_runs,
            max(depth, len(levels)),
        )
    return union_all(candidates)


def _iter_level_candidates(
    sets: DataFrame, frontier: DataFrame, search: ChosenPathSearch
) -> Iterator[DataFrame]:
    """Split buckets across the cluster, yielding the candidate groups from the buckets completed at each level."""
    while True:
        members = _split_buckets(frontier, search.threshold)
        buckets = members.groupBy("path").agg(
            F.count("*").alias("size"), F.min("set").alias("leader")
        )
        oversized_buckets = checkpoint(buckets.filter(F.col("size") > search.task_sets))
        grouped_members = members.join(oversized_buckets, "path", "left_anti").groupBy(
            "path"
        )
        task_buckets = grouped_members.agg(
            F.sort_array(F.collect_list(F.struct("set", "sketch"))).alias("members")
        )
        candidates = flat_map(
            task_buckets.filter(F.size("members") > 1),
            search.search_bucket,
            "leader long, set long",
        )
        if oversized_buckets.isEmpty():
            yield candidates
            return

        oversized_members = members.join(oversized_buckets, "path")
        dense_paths = checkpoint(_find_dense_paths(oversized_members, search))
        yield candidates.unionByName(
            oversized_members.join(dense_paths, "path", "left_semi").select(
                "leader", "set"
            )
        )
        frontier = checkpoint(
            oversized_members.join(dense_paths, "path", "left_anti")
            .select("path", "set")
            .join(sets, "set")
        )
        if frontier.isEmpty():
            return


def _split_buckets(df: DataFrame, threshold: float) -> DataFrame:
    """Extend each `path` with the set's token at each position sampled for that path."""
    num_branches = F.floor(1 / threshold + deterministic_uniform("path")).cast("int")
    position = F.pmod(F.xxhash64("path", "branch"), F.lit(NUM_MINHASHES)).cast("int")
    child_path = F.xxhash64(
        "path", "branch", F.substring("tokens", 4 * position + 1, 4)
    )
    branched = df.withColumn("branch", F.explode(F.sequence(F.lit(1), num_branches)))
    return branched.select(child_path.alias("path"), "set", "sketch")


def _find_dense_paths(members: DataFrame, search: ChosenPathSearch) -> DataFrame:
    sample = members.filter(
        deterministic_uniform("path", "set") * F.col("size") < _DENSITY_SAMPLE
    )
    samples = sample.groupBy("path").agg(F.collect_list("sketch").alias("sample"))
    is_dense = map_slices(
        lambda batch: [
            search.is_dense(_to_sketch_matrix(sketches.values)) for sketches in batch
        ],
        F.col("sample"),
        "boolean",
    )
    return samples.withColumn("is_dense", is_dense).filter("is_dense").select("path")


def _to_sketch_matrix(sketches: pa.BinaryArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint8).reshape(
        -1, NUM_MINHASHES
    )


def _estimate_similarities(sketches: np.ndarray) -> np.ndarray:
    """Return the fraction of matching bytes for each pair of sketches, using popcount on eight bytes at a time."""
    return (
        np.bitwise_count((sketches[:, None] == sketches).view(np.uint64)).sum(
            axis=2, dtype=np.int16
        )
        / NUM_MINHASHES
    )
