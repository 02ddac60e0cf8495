"""Dictionary encoding and Bloom filters that reduce shuffle size when joining wide rows. Neither affects results."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examloom.sources.small import broadcast_if_small, collect_small, nested_literal

# The dictionary is embedded in the query plan, so its size is capped. Strings not in it are shuffled in full.
MAX_DICTIONARY_CODES = 1_000
ENCODABLE_LENGTHS = range(4, 4_096)
SAMPLE_FRACTION = 0.01
_LITERAL_PREFIX = "="

# Bloom filter lanes and 64-bit words per lane, which bound the broadcast size. Each key sets one bit per lane, all in
# the same row of words, to keep broadcast overhead low. A fuller filter passes more false positives to the exact join.
BLOOM_FILTER_LANES = 5
FILTER_WORDS = 2**18


class Codebook:
    """Dictionary encoder for frequently repeated strings, built from (column, text) pairs."""

    def __init__(self, texts: Iterable[Sequence[str | None]] = ()) -> None:
        encodable = dict.fromkeys(
            (column, text)
            for column, text in texts
            if len(text or "") in ENCODABLE_LENGTHS
        )
        texts_by_column = defaultdict(list)
        for column, text in islice(encodable, MAX_DICTIONARY_CODES):
            texts_by_column[column].append(text)
        self._texts = {
            column: nested_literal(values, "array<string>")
            for column, values in texts_by_column.items()
        }

    @classmethod
    def learn(cls, df: DataFrame, columns: Sequence[str]) -> "Codebook":
        """Build a codebook from the most frequent strings in a sample of `df`."""
        sampled = (
            df.select(*columns)
            .sample(SAMPLE_FRACTION, seed=0)
            .unpivot([], list(columns), "column", "text")
        )
        encodable = sampled.filter(
            F.length("text").between(ENCODABLE_LENGTHS[0], ENCODABLE_LENGTHS[-1])
        )
        value_counts = encodable.groupBy("column", "text").count().filter("count > 1")
        most_frequent = value_counts.orderBy(F.desc("count"), "column", "text").limit(
            MAX_DICTIONARY_CODES
        )
        return cls(collect_small(most_frequent.drop("count"), "common texts"))

    def shorten(self, df: DataFrame) -> DataFrame:
        """Replace strings with dictionary codes. Encoded values can be copied, but are opaque until `restore`."""

        def encode(text: Column, dictionary: Column) -> Column:
            position = F.nullif(F.array_position(dictionary, text), F.lit(0))
            return F.coalesce(
                position.cast("string"), F.concat(F.lit(_LITERAL_PREFIX), text)
            )

        return df.withColumns(
            {
                name: encode(F.col(name), dictionary)
                for name, dictionary in self._texts.items()
            }
        )

    def restore(self, df: DataFrame) -> DataFrame:
        """Decode the columns encoded by `shorten`."""

        def decode(code: Column, dictionary: Column) -> Column:
            literal = F.when(code.startswith(_LITERAL_PREFIX), F.substr(code, F.lit(2)))
            return literal.otherwise(F.element_at(dictionary, code.try_cast("int")))

        return df.withColumns(
            {
                name: decode(F.col(name), dictionary)
                for name, dictionary in self._texts.items()
            }
        )


class FlagLookup:
    """Adds boolean flags to wide rows with minimal shuffling, even if the lookup table is too large to broadcast.

    `lookup_df` must have a key column followed by the flag columns, with no nulls and one row for every key to be
    looked up. One Bloom filter per flag estimates its value, and only the false positive keys are joined.
    """

    def __init__(self, lookup_df: DataFrame) -> None:
        self._facts = lookup_df
        self._key, *flag_names = lookup_df.columns
        estimates = self._guess(
            lookup_df.select(self._key, F.struct(*flag_names).alias("truth")),
            flag_names,
        )
        corrections = estimates.filter(F.struct(*flag_names) != F.col("truth")).select(
            self._key, "truth"
        )
        self._correct = _build_adaptive_left_join(corrections, [self._key])

    def attach(self, df: DataFrame, *flag_names: str) -> DataFrame:
        """Add the named flag columns. Flags are false where the key is null."""
        flags = (
            (F.col(self._key).isNotNull() & F.coalesce(f"truth.{name}", name)).alias(
                name
            )
            for name in flag_names
        )
        return self._correct(self._guess(df, flag_names)).select(*df.columns, *flags)

    def _guess(self, df: DataFrame, flag_names: Sequence[str]) -> DataFrame:
        for name in flag_names:
            flagged = add_bloom_flag(df, self._facts.filter(name).select(self._key))
            df = flagged.selectExpr(*df.columns, f"may_match AS {name}")
        return df


def flag_matching_rows(df: DataFrame, keys: DataFrame, flag_name: str) -> DataFrame:
    """Left join to `keys` and record in `flag_name` whether each row matched. Use when many rows share a key.

    Only distinct keys are shuffled, to find the cases a Bloom filter can't resolve: false positives and duplicate keys.
    """
    flagged = add_bloom_flag(df, keys).withColumn(
        flag_name, F.expr(" IS NOT NULL AND ".join([*keys.columns, "may_match"]))
    )
    candidate_keys = flagged.filter(flag_name).select(
        *keys.columns, F.lit(0).alias("copies")
    )
    match_counts = (
        candidate_keys.union(keys.withColumn("copies", F.lit(1)))
        .groupBy(keys.columns)
        .agg(F.sum("copies").alias("met"))
    )
    exact_flag = F.expr(
        "explode(array_repeat(met > 0, int(greatest(met, 1)))) AS truth"
    )
    join_corrections = _build_adaptive_left_join(
        match_counts.filter("met != 1").select(*keys.columns, exact_flag), keys.columns
    )
    return join_corrections(flagged.select(*df.columns, flag_name)).select(
        *df.columns, F.coalesce("truth", flag_name).alias(flag_name)
    )


def _build_adaptive_left_join(
    right_df: DataFrame, on: list[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that left joins `right_df`, using a broadcast if it is small and a Bloom filter otherwise."""
    if (broadcast_df := broadcast_if_small(right_df)) is right_df:
        return lambda df: bloom_left_join(df, right_df, right_df.select(*on))
    return lambda df: df.join(broadcast_df, on, "left")


def bloom_prefilter(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `df` by a Bloom filter of `keys` without shuffling it. Keeps all matches, plus any false positives."""
    return add_bloom_flag(df, keys).filter("may_match").select(*df.columns)


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join on the columns of `keys`, shuffling only the rows that pass a Bloom filter of those keys."""
    # Spark would push a native semi or anti join down to the scan, before the Bloom filter and any dictionary encoding.
    return (
        bloom_prefilter(df, keys)
        .join(keys.distinct().hint("merge"), keys.columns)
        .select(*df.columns)
    )


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on the columns of `keys`, shuffling only the rows that pass a Bloom filter of those keys."""
    return (
        bloom_left_join(df, keys.withColumn("matched", F.lit(True)), keys)
        .filter("matched IS NULL")
        .drop("matched")
    )


def find_false_positive_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct keys of `df` that pass a Bloom filter of `keys` but aren't in `keys`."""
    candidate_keys = bloom_prefilter(df.select(*keys.columns), keys).distinct()
    joined = candidate_keys.join(
        keys.withColumn("matched", F.lit(True)).hint("merge"), keys.columns, "left"
    )
    return joined.filter("matched IS NULL").drop("matched")


def bloom_anti_join_grouped(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Like `bloom_anti_join`, for many rows per key. Compares keys first, so dropped rows aren't shuffled."""
    no_match_sql = " OR ".join(
        ["NOT may_match", *(f"`{name}` IS NULL" for name in keys.columns)]
    )
    false_positive_rows = bloom_semi_join(df, find_false_positive_keys(df, keys))
    return (
        add_bloom_flag(df, keys)
        .filter(no_match_sql)
        .select(*df.columns)
        .unionByName(false_positive_rows)
    )


def bloom_left_join(df: DataFrame, right_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left join to `right_df`, shuffling only the rows that pass a Bloom filter of its join keys, `keys`."""
    # Force a sort-merge join: millions of keys read from well-compressed files can still look small enough to broadcast.
    joined = bloom_prefilter(df, keys).join(
        right_df.hint("merge"), keys.columns, "left"
    )
    unmatched = add_bloom_flag(df, keys).filter("NOT may_match").select(*df.columns)
    return unmatched.unionByName(joined, allowMissingColumns=True)


def add_bloom_flag(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a `may_match` flag for rows that pass a Bloom filter of `keys`. Rows with equal keys get the same value."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys.columns)})"
    word_index = F.expr(f"pmod({hash_sql} >> {6 * BLOOM_FILTER_LANES}, {FILTER_WORDS})")
    bit_masks = {
        f"filter_lane{lane}": f"shiftleft(1L, int(({hash_sql} >> {6 * lane}) & 63))"
        for lane in range(BLOOM_FILTER_LANES)
    }
    lane_aggs = (
        F.expr(f"bit_or({mask}) AS {lane}") for lane, mask in bit_masks.items()
    )
    bloom_filter = keys.groupBy(word_index.alias("filter_word")).agg(*lane_aggs)
    probed = df.join(
        F.broadcast(bloom_filter), word_index == F.col("filter_word"), "left"
    )
    all_bits_set = " AND ".join(
        f"({lane} & {mask}) != 0" for lane, mask in bit_masks.items()
    )
    return probed.withColumn("may_match", F.expr(f"({all_bits_set}) IS TRUE"))
