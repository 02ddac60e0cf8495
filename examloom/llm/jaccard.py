"""Jaccard similarity join and near-duplicate removal based on word n-grams.

Documents are first deduplicated by shingle set. `ChosenPathSearch` then builds candidate groups, whose members are
compared exactly. Each set is assigned to a home block of bounded size and replicated to one tile (a pair of blocks) for
each block that holds its candidates. Two sets are compared only in the tile of their two home blocks, so each link is
counted once without materializing an edge list. A tile returns one row per set, with its link count in that tile and
the smallest row key reachable from it.

A large cluster of near duplicates would need a tile for every pair of its blocks. To avoid this, it is first compared
with a pivot, its most representative member. Sets close to the pivot form the cluster's core and are never compared
with each other.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from examloom.frames import prepare_for_skewed_join
from examloom.llm.batches import map_slices
from examloom.llm.chosen_paths import (
    ChosenPathSearch,
    label_components,
    compute_minhash,
    build_candidate_groups,
)
from examloom.llm.documents import checkpoint, pack_row, text_or_empty, unpack_row
from examloom.llm.hashing import hash_ngrams, normalize_text, hash_words
from examloom.operators.components import connected_components

_BLOCK_SHINGLES = 1 << 19
_COLUMNS_PER_PRODUCT = 4096
_NO_CORE = -1


def jaccard_join(
    documents: DataFrame,
    n: int = 5,
    search: ChosenPathSearch = ChosenPathSearch(),
    block_sets: int = 400,
) -> DataFrame:
    """Cluster similar documents and return one row per document with its integer `doc_id`, `class_id` and `n_links`.

    Two rows are linked if their sets of lowercased `n`-word shingles meet the Jaccard threshold of `search`. Every
    link is verified against the full texts. `class_id` is the smallest id in the row's connected component.

    A text with fewer than `n` words is a single shingle, so it links only to its duplicates. Texts with no words,
    including null, are duplicates of each other. Repeated rows are treated like any other duplicates. Rows with a null
    id are included, and `class_id` is null only if every id in the component is null. Other columns are ignored.

    Exact duplicates add no comparisons. By the triangle inequality, texts within half the allowed Jaccard distance of
    a pivot are all linked, so they cost one comparison each. Every other text is compared with all its candidates,
    using matrix products in tiles of about 2 * `block_sets` sets.
    """
    rows, sets = _cluster_documents(
        documents,
        n,
        search,
        block_sets,
        core_similarity=(1 + search.threshold) / 2 + 1e-12,
    )
    clustered = rows.join(sets, "digest")
    return clustered.select(
        _extract_doc_id("name").alias("doc_id"),
        _extract_doc_id("first").alias("class_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame,
    n: int = 5,
    search: ChosenPathSearch = ChosenPathSearch(),
    block_sets: int = 400,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each `jaccard_join` component, preserving all columns.

    Link counts aren't needed here, so all texts linked to a pivot can skip pairwise comparison with each other.
    """
    _, sets = _cluster_documents(
        documents, n, search, block_sets, core_similarity=search.threshold
    )
    canonical_keys = sets.filter("is_first").select(F.col("first").alias("name"))
    return unpack_row(
        pack_row(documents, name=_row_key())
        .dropDuplicates(["name"])
        .join(canonical_keys, "name", "left_semi")
    )


def hash_shingles(text: str, n: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles."""
    word_hashes = hash_words(normalize_text(text).split() or [b""])
    shingles = np.sort(hash_ngrams(word_hashes, min(n, len(word_hashes))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _row_key() -> Column:
    """Build a string key that is shared only by duplicate rows, sorts by id (nulls last) and ends with the id."""
    unsigned_id = F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(2**63)))
    sort_prefix = F.coalesce(F.lpad(F.hex(unsigned_id), 16, "0"), F.lit("~"))
    return F.format_string("%s %x %s", sort_prefix, F.xxhash64("text"), "doc_id")


def _extract_doc_id(key_col: str) -> Column:
    return F.substring_index(key_col, " ", -1).try_cast("long")


def _cluster_documents(
    documents: DataFrame,
    n: int,
    search: ChosenPathSearch,
    block_sets: int,
    core_similarity: float,
) -> tuple[DataFrame, DataFrame]:
    """Cluster documents by shingle set and return a row-level and a set-level DataFrame.

    The first maps each row key (`name`) to its set's `digest`. The second maps each digest to `n_links` and the
    smallest key in its component (`first`). Sets that meet `core_similarity` with the same pivot count as linked.
    """
    texts = documents.select(_row_key().alias("name"), text_or_empty().alias("text"))
    signature = map_slices(
        lambda batch: [
            _compute_signature(hash_shingles(text, n)) for text in batch.to_pylist()
        ],
        F.col("text"),
        "struct<digest: binary, shingles: long, tokens: binary, sketch: binary>",
    )
    rows = checkpoint(
        texts.select("name", signature.alias("summary")).select("name", "summary.*")
    )
    signature_aggs = [
        F.first(name).alias(name) for name in ("shingles", "tokens", "sketch")
    ]
    distinct_sets = rows.groupBy("digest").agg(
        F.min("name").alias("name"), F.count("*").alias("copies"), *signature_aggs
    )
    sets = checkpoint(distinct_sets.withColumn("set", F.monotonically_increasing_id()))

    def compare_with_pivots(candidates: DataFrame) -> DataFrame:
        return _compare_candidates(
            candidates, texts.join(candidates, "name", "left_semi"), n, core_similarity
        )

    members = _assign_cores(
        _build_cluster_members(build_candidate_groups(sets, search), sets),
        sets,
        block_sets,
        compare_with_pivots,
    )
    matches = _compare_candidates(
        _assign_comparison_blocks(members, block_sets), texts, n, search.threshold
    ).unionByName(_infer_core_links(members))
    link_totals = matches.groupBy("name").agg(
        F.sum("links").alias("links"), F.collect_set("reached").alias("reached")
    )
    n_links = (F.col("copies") - 1 + F.zeroifnull("links")).alias("n_links")
    node = F.coalesce(F.array_min("reached"), "name").alias("node")
    linked = checkpoint(
        sets.join(link_totals, "name", "left").select(
            "digest", "name", n_links, node, "reached"
        )
    )

    # Components within each tile are already resolved. Only sets with several tile-level roots need to merge them.
    roots = connected_components(
        linked.select("node", F.explode("reached").alias("other"))
    )
    canonical_key = F.coalesce("root", "node")
    return rows.select("name", "digest"), linked.join(roots, "node", "left").select(
        "digest",
        "n_links",
        canonical_key.alias("first"),
        (canonical_key == F.col("name")).alias("is_first"),
    )


def _compute_signature(shingles: np.ndarray) -> tuple[bytes, int, bytes, bytes]:
    return xxh3_128_digest(shingles), len(shingles), *compute_minhash(shingles)


def _build_cluster_members(candidate_groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Return sets that have candidates, with their group `leaders`, the smallest as `label`, and `core` unassigned."""
    leaders_by_set = candidate_groups.groupBy("set").agg(
        F.collect_set("leader").alias("leaders")
    )
    members = leaders_by_set.join(
        sets.select("set", "name", "copies", "shingles"), "set"
    )
    return checkpoint(
        members.withColumns(
            {"label": F.array_min("leaders"), "core": F.lit(_NO_CORE).cast("long")}
        )
    )


def _assign_home_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Assign each set a `home` block by label and core, salting oversized groups across multiple `blocks`."""
    n_blocks = F.ceil(
        F.greatest(F.count("*") / block_sets, F.sum("shingles") / _BLOCK_SHINGLES)
    )
    oversized_groups = checkpoint(
        members.groupBy("label", "core")
        .agg(n_blocks.alias("blocks"))
        .filter("blocks > 1")
    )
    home_block = F.xxhash64(
        "label", "core", F.pmod(F.xxhash64("set"), F.coalesce("blocks", F.lit(1)))
    )
    return members.join(oversized_groups, ["label", "core"], "left").withColumn(
        "home", home_block
    )


def _assign_cores(
    members: DataFrame,
    sets: DataFrame,
    block_sets: int,
    compare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compare each multi-block cluster with its pivot, block by block, and set `core` to `label` for close members."""
    large_clusters = _assign_home_blocks(members, block_sets).filter("blocks > 1")
    if large_clusters.isEmpty():
        return members
    pivot_block = F.xxhash64("label")
    pivots = _select_pivots(
        checkpoint(large_clusters.join(sets.select("set", "sketch"), "set"))
    ).withColumn("home", pivot_block)
    candidates = large_clusters.select(
        "name", "copies", "home", F.array(pivot_block).alias("homes")
    )
    core_keys = (
        compare(checkpoint(candidates.unionByName(pivots.select(candidates.columns))))
        .select("name")
        .distinct()
    )
    flagged = members.join(
        core_keys.withColumn("is_close", F.lit(True)), "name", "left"
    )
    core = F.when(F.col("is_close"), F.col("label")).otherwise(F.col("core"))
    return checkpoint(flagged.withColumn("core", core).drop("is_close"))


def _select_pivots(clusters: DataFrame) -> DataFrame:
    """For each `label`, return its `homes` and the `name` and `copies` of the set closest to the consensus sketch."""
    clusters = clusters.withColumn(
        "marks", F.regexp_extract_all(F.hex("sketch"), F.lit(".."), 0)
    )
    sketch_bytes = clusters.select(
        "label", F.posexplode("marks").alias("position", "mark")
    )
    modes = sketch_bytes.groupBy("label", "position").agg(
        F.mode("mark", deterministic=True).alias("mark")
    )
    ordered_modes = F.sort_array(F.collect_list(F.struct("position", "mark")))["mark"]
    consensus_sketches = checkpoint(
        modes.groupBy("label").agg(ordered_modes.alias("majority"))
    )
    agreement = F.size(
        F.array_remove(
            F.zip_with("marks", "majority", lambda value, mode: value == mode), False
        )
    )
    best = F.max(F.struct(agreement.alias("agreement"), "name", "copies")).alias("best")
    pivots = (
        clusters.join(consensus_sketches, "label")
        .groupBy("label")
        .agg(best, F.collect_set("home").alias("homes"))
    )
    return pivots.select("label", "homes", "best.name", "best.copies")


def _infer_core_links(members: DataFrame) -> DataFrame:
    """Infer the result `_compare_candidates` would return if all sets in a core were compared in one tile."""
    core_members = members.filter(F.col("core") != _NO_CORE)
    cores = core_members.groupBy("core").agg(
        F.sum("copies").alias("documents"), F.min("name").alias("reached")
    )
    links = (F.col("documents") - F.col("copies")).alias("links")
    return core_members.join(prepare_for_skewed_join(cores), "core").select(
        "name", links, "reached"
    )


def _assign_comparison_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Return each set's `home` block and the blocks to compare it with (`homes`).

    These are all blocks in the set's candidate groups, including its own, except blocks that belong to its core.
    """
    memberships = _assign_home_blocks(members, block_sets).select(
        "name", "copies", "core", "home", F.explode("leaders").alias("leader")
    )
    blocks_outside_core = F.filter(
        "homes",
        lambda block: (block["core"] == _NO_CORE) | (block["core"] != F.col("core")),
    )
    group_blocks = (
        memberships.groupBy("leader")
        .agg(F.collect_set(F.struct("core", "home")).alias("homes"))
        .withColumn("core", F.explode(F.array_distinct("homes.core")))
        .withColumn("homes", blocks_outside_core["home"])
        .filter(F.size("homes") > 0)
    )
    set_aggs = [F.first(name).alias(name) for name in ("copies", "home")]
    target_blocks = F.array_distinct(F.flatten(F.collect_list("homes"))).alias("homes")
    return (
        memberships.join(prepare_for_skewed_join(group_blocks), ["leader", "core"])
        .groupBy("name")
        .agg(*set_aggs, target_blocks)
    )


def _compare_candidates(
    candidates: DataFrame, texts: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Return a row per matched set and tile, with its linked document count (`links`) and smallest key `reached`."""
    shingles = map_slices(
        lambda batch: [hash_shingles(text, n).tobytes() for text in batch.to_pylist()],
        F.col("text"),
        "binary",
    )
    with_shingles = (
        texts.dropDuplicates(["name"])
        .join(candidates, "name")
        .withColumn("shingles", shingles)
    )
    replicated = with_shingles.select(
        "name", "copies", "shingles", "home", F.explode("homes").alias("host")
    )
    tiles = replicated.groupBy(
        F.least("home", "host").alias("low"), F.greatest("home", "host").alias("high")
    )
    return tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold),
        "name string, links long, reached string",
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("name")
    copies, home_blocks, target_blocks = (
        tile[name].to_numpy() for name in ("copies", "home", "host")
    )
    sets = list(
        map(partial(np.frombuffer, dtype=np.uint64), tile["shingles"].to_pylist())
    )
    sizes = np.array([len(shingles) for shingles in sets])
    intersections = _count_intersections(sets, sizes)
    adjacency = (
        intersections / (sizes[:, None] + sizes - intersections) >= threshold
    ) & (target_blocks[:, None] == home_blocks)
    np.fill_diagonal(adjacency, False)
    result = {
        "name": tile["name"],
        "links": adjacency @ copies,
        "reached": tile["name"].take(label_components(adjacency)),
    }
    return pa.table(result).filter(adjacency.any(axis=1))


def _count_intersections(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Count shared shingles for each pair of distinct sets by multiplying the incidence matrix by its transpose."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_duplicate = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    row_indices = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    column_indices = np.cumsum(~is_duplicate[is_shared]) - 1
    n_columns = column_indices.max(initial=-1) + 1

    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        batch = slice(
            *np.searchsorted(column_indices, [start, start + _COLUMNS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_PRODUCT, n_columns - start)), np.float32
        )
        incidence[row_indices[batch], column_indices[batch] - start] = 1
        intersections += incidence @ incidence.T
    return intersections
