"""Check that dictionary encoding and Bloom filters preserve results for any string value or filter saturation."""

import pytest

from examloom.narrowing import (
    Codebook,
    FlagLookup,
    bloom_semi_join,
    flag_matching_rows,
    bloom_prefilter,
    bloom_anti_join,
    bloom_anti_join_grouped,
)
from examloom.operators.mutations import add_membership_flag
from examloom.schemas import Table
from examloom.sources.small import create_local_df
from examloom.sources.store import Patch, TableStore
from tests.support.compare import assert_same_rows, values

NOTES = Table("notes", "note_id string, text string", texts=("text",))


def test_dictionary_encoding_round_trips_any_string(spark):
    texts = [
        "common text",
        "=common text",
        "rare text",
        "1",
        "2",
        "=",
        "==1",
        "",
        None,
        "已选中\n'x'",
    ]
    df = create_local_df(spark, enumerate(texts), "id int, text string")
    codebook = Codebook(
        [("text", "common text"), ("text", None), ("text", "=common text")]
    )
    assert values(codebook.shorten(df).filter("id < 2"), "text") == ["1", "2"]
    assert_same_rows(codebook.restore(codebook.shorten(df).repartition(2)), df)


@pytest.mark.parametrize("words", [1, 1_024])
def test_bloom_joins_match_regular_joins(spark, monkeypatch, words):
    monkeypatch.setattr("examloom.narrowing.FILTER_WORDS", words)
    df = spark.range(900).selectExpr("string(nullif(id % 500, 7)) AS key", "id")
    keys_df = spark.range(600).selectExpr("string(nullif(id % 200 * 3, 9)) AS key")
    assert_same_rows(bloom_semi_join(df, keys_df), df.join(keys_df, "key", "left_semi"))
    assert_same_rows(bloom_anti_join(df, keys_df), df.join(keys_df, "key", "left_anti"))


def test_wide_table_patches_insert_new_keys_without_deleting_them_first(
    spark, build, settings
):
    def make_notes(*rows):
        return create_local_df(spark, rows, NOTES.ddl)

    store = TableStore(spark, build().path, settings)
    bulk_df = spark.range(30_000).selectExpr(
        "md5(string(id)) AS note_id", "'common text' AS text"
    )
    store.commit("job", {NOTES: bulk_df.union(make_notes(("a", "old"), ("b", "old")))})
    store.commit(
        "job",
        {
            NOTES: Patch(
                make_notes(("c", "1"), ("d", "old"), ("e", "old")),
                "note_id",
                make_notes(),
            )
        },
    )
    store.commit(
        "job", {NOTES: Patch(make_notes(("a", None), ("d", "common text")), "note_id")}
    )
    store.commit(
        "job",
        {
            NOTES: Patch(
                make_notes(("f", "")), "note_id", make_notes(("b", None), ("e", None))
            )
        },
    )
    expected_df = make_notes(("a", None), ("c", "1"), ("d", "common text"), ("f", ""))
    assert_same_rows(store[NOTES], bulk_df.union(expected_df))
    assert_same_rows(
        store.lookup(
            NOTES, make_notes(*((key, None) for key in "abcdef")).select("note_id")
        ),
        expected_df,
    )


@pytest.mark.parametrize("words", [1, 1_024])
def test_patches_keyed_by_user_match_full_rewrite(
    spark, build, settings, monkeypatch, words
):
    def make_notes(condition, text):
        return base_df.filter(condition).selectExpr(
            "note_id", "user_id", f"'{text}' AS text"
        )

    monkeypatch.setattr("examloom.narrowing.FILTER_WORDS", words)
    monkeypatch.setattr("examloom.sources.store.NARROW_FROM_BYTES", 0)
    table = Table(
        "notes", "note_id string, user_id string, text string", texts=("text",)
    )
    base_df = spark.range(900).selectExpr(
        "string(id) AS note_id", "string(nullif(id % 300, 7)) AS user_id", "id"
    )
    store = TableStore(spark, build().path, settings)
    store.commit("job", {table: make_notes("true", "first")})
    store.commit(
        "job",
        {
            table: Patch(
                make_notes("id % 4 = 0", "second"),
                "user_id",
                base_df.filter("id % 2 = 0"),
            )
        },
    )
    store.commit("job", {table: Patch(make_notes("id % 3 = 0", "third"), "user_id")})
    retained_df = make_notes("id % 3 > 0 AND id % 2 = 1", "first").union(
        make_notes("id % 3 > 0 AND id % 4 = 0", "second")
    )
    expected_df = retained_df.union(make_notes("id % 3 = 0", "third"))
    users_df = base_df.filter("id < 200").select("user_id")
    assert_same_rows(store[table], expected_df)
    assert_same_rows(
        store.lookup_in_place(table, users_df),
        expected_df.join(users_df, "user_id", "left_semi"),
    )
    assert_same_rows(
        bloom_anti_join_grouped(base_df, users_df),
        base_df.join(users_df, "user_id", "left_anti"),
    )


def test_bloom_filter_false_positive_rate_is_low_with_ten_million_keys(spark):
    keys_df = spark.range(10_000_000, numPartitions=2)
    unmatched_df = spark.range(-100_000, 0)
    assert bloom_prefilter(unmatched_df, keys_df).count() < 5_000


@pytest.mark.parametrize(
    ("words", "broadcast_rows"), [(1, 3), (1, 1_000), (4, 1_000), (1_024, 1_000)]
)
def test_flag_lookups_match_join_based_flags(spark, monkeypatch, words, broadcast_rows):
    monkeypatch.setattr("examloom.narrowing.FILTER_WORDS", words)
    monkeypatch.setattr("examloom.sources.small.MAX_SMALL_ROWS", broadcast_rows)
    df = spark.range(900).selectExpr("string(nullif(id % 500, 7)) AS key", "id")
    keys_df = spark.range(250).selectExpr("string(nullif(id % 200 * 3, 9)) AS key")
    assert_same_rows(
        flag_matching_rows(df, keys_df, "met"),
        add_membership_flag(df, keys_df, "key", "met"),
    )

    flags_df = spark.range(500).selectExpr(
        "string(nullif(id, 7)) AS key", "id % 2 = 1 AS odd", "id < 9 AS low"
    )
    expected_df = df.join(flags_df, "key", "left").fillna(False)
    assert_same_rows(FlagLookup(flags_df).attach(df, "odd", "low"), expected_df)
