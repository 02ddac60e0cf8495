"""Reconstruct chats from email and forum messages using only their quoted text. Implemented entirely in Spark SQL.

A line's quote level is its number of leading `>` characters; level 0 is unquoted text. Lines and paragraphs are
normalised and hashed, so a quote still matches after being trimmed to a few lines or rewrapped. Each reply's parent
is found by joining quoted passages to unquoted ones, both with and without their nested quotes as context. Pointer
jumping then orders the replies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examloom.frames import prepare_for_skewed_join, union_all
from examloom.functions.lambdas import evaluate_once
from examloom.llm.documents import checkpoint, text_or_empty

_QUOTE_PREFIX_PATTERN = r"^[ \t>]*+"
# Any whitespace other than a single space. The leading character class lets the regex engine skip other text quickly.
_IRREGULAR_WHITESPACE_PATTERN = r"[\s\h](?:[\s\h]++|(?<! ))"
# Verbs that email clients use in quote attribution lines in English, German, French and Spanish.
_ATTRIBUTION_VERB_PATTERN = r"(^| )(wrote|writes|schrieb|a écrit|escribió)[ :]"


def link_replies(
    messages: DataFrame, scope: Column | None = None, min_chars: int = 12
) -> DataFrame:
    """Thread messages (`message_id`, `sent`, `role`, `text`) into conversations and strip quotes from `text`.

    A passage's original is the first message, by `sent` and then id, that contains it unquoted within the same
    `scope`, such as a mailing list. Given a nested quote, the first message that contains the passage in reply to that
    quote is also an original, which disambiguates common replies like "Yes." A message's parent is the earlier
    original it quotes at the lowest level, so a nested quote can link across a missing message. Ties go to the
    original quoted in full with the most nested levels; then to the most quoted characters, with passages weighted by
    inverse frequency; then to the latest. An original matched only by passages shorter than `min_chars`, with no
    nested quote to confirm it, ranks last.

    Returns one row per message: the four input columns, `parent_id` and its `quote_level` (null if there is no
    parent), `thread_id` (the root message) and `depth`, and `conversation_id` and `turn`. The first reply to a message
    is the next turn of its conversation. Any other message starts a new conversation at turn 0, keyed by its own id.

    A null `sent` sorts first. Rows are deduplicated by id, keeping the earliest and breaking ties deterministically.
    Rows with a null id can't be linked and are dropped. Other columns are ignored.
    """
    parsed = _deduplicate_by_id(
        _parse_messages(messages, F.lit(0) if scope is None else scope)
    )
    links = checkpoint(_choose_parents(parsed, min_chars))
    return (
        parsed.drop("passages", "histories")
        .join(_assign_threads(parsed.select("message_id"), links), "message_id")
        .select(
            *("message_id", "sent", "role", "text"),
            *(
                "parent_id",
                "quote_level",
                "thread_id",
                "depth",
                "conversation_id",
                "turn",
            ),
        )
    )


def format_chats(
    linked: DataFrame,
    template: str = "<|%s|>\n%s<|end|>\n",
    turns_per_part: int = 64,
    default_role: str = "user",
) -> DataFrame:
    """Render the conversations from `link_replies` as `chat` strings. `template` takes each turn's role and text.

    To bound row size, each conversation is split into one row per `part` of at most `turns_per_part` turns.
    `replies_to` is the parent of a part's first turn. Turns that contain only quoted text are listed in `message_ids`
    but omitted from `chat`.
    """
    rendered = F.when(
        F.col("text") != "",
        F.format_string(template, F.coalesce("role", F.lit(default_role)), "text"),
    )
    turn = F.struct("turn", "message_id", "parent_id", rendered.alias("written"))
    parts = linked.groupBy(
        "thread_id",
        "conversation_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
    )
    return parts.agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "thread_id",
        "conversation_id",
        "part",
        F.col("turns")[0]["parent_id"].alias("replies_to"),
        F.col("turns.message_id").alias("message_ids"),
        F.array_join("turns.written", "").alias("chat"),
    )


def _parse_messages(messages: DataFrame, scope: Column) -> DataFrame:
    """Parse each message with a non-null id into its unquoted `text` and its hashed `passages` and `histories`."""

    def build_content(lines: Column) -> Column:
        return F.struct(
            _extract_unquoted_text(lines).alias("text"),
            _hash_passages(lines, scope).alias("passages"),
            _hash_quote_histories(lines, scope).alias("histories"),
        )

    content = evaluate_once(_parse_lines(text_or_empty()), build_content).alias(
        "content"
    )
    return messages.filter("message_id IS NOT NULL").select(
        "message_id", "sent", "role", F.inline(F.array(content))
    )


def _deduplicate_by_id(parsed: DataFrame) -> DataFrame:
    """Keep the earliest row per id. Rows are checkpointed in place and selected by row id to avoid shuffling text."""
    numbered = checkpoint(
        parsed.withColumns(
            {"number": F.monotonically_increasing_id(), "hash": F.xxhash64("*")}
        )
    )
    earliest = F.min(F.struct("sent", "hash", "number"))["number"].alias("earliest")
    id_counts = numbered.groupBy("message_id").count()
    duplicates = numbered.join(
        checkpoint(id_counts.filter("count > 1")), "message_id", "left_semi"
    )
    if duplicates.isEmpty():
        return numbered.select(parsed.columns)
    with_earliest = numbered.join(
        checkpoint(duplicates.groupBy("message_id").agg(earliest)), "message_id", "left"
    )
    return with_earliest.filter("earliest IS NULL OR earliest = number").select(
        parsed.columns
    )


def _parse_lines(text: Column) -> Column:
    """Parse each line into its `raw` text, quote `level` and normalised `words`, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0), F.lit(">")
        )
        words = F.trim(
            F.regexp_replace(
                F.lower(F.ltrim(line, F.lit(" \t>"))),
                _IRREGULAR_WHITESPACE_PATTERN,
                " ",
            )
        )
        return F.struct(line.alias("raw"), level.alias("level"), words.alias("words"))

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, index: Column) -> Column:
            next_line = F.get(
                lines,
                index + F.when(F.get(lines, index + 1)["words"] == "", 2).otherwise(1),
            )
            is_deeper = F.coalesce(next_line["level"] > line["level"], F.lit(False))
            return (
                line["words"].endswith(":")
                & is_deeper
                & line["words"].rlike(_ATTRIBUTION_VERB_PATTERN)
            )

        return F.filter(lines, lambda line, index: ~is_attribution(line, index))

    raw_lines = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")
    return evaluate_once(F.transform(raw_lines, parse_line), drop_attributions)


def _extract_unquoted_text(lines: Column) -> Column:
    unquoted = F.array_join(
        F.filter(lines, lambda line: line["level"] == 0)["raw"], "\n"
    )
    return F.btrim(F.regexp_replace(unquoted, r"\n\n\n+", "\n\n"), F.lit(" \t\n"))


def _hash_passages(lines: Column, scope: Column) -> Column:
    """Return `level`, `digest` and `chars` for each line and paragraph (consecutive non-blank lines at one level)."""

    def level_at(index: Column) -> Column:
        line = F.get(lines, index)
        return F.when(line["words"] != "", line["level"])

    def hash_paragraphs(boundaries: Column) -> Column:
        def hash_paragraph(start: Column, index: Column) -> Column:
            words = F.array_join(
                F.slice(lines, start + 1, F.get(boundaries, index + 1) - start)[
                    "words"
                ],
                " ",
            )
            return evaluate_once(
                words, lambda joined: hash_passage(level_at(start), joined)
            )

        return F.transform(boundaries, hash_paragraph)

    def hash_passage(level: Column, words: Column) -> Column:
        digest = F.xxhash64(words, scope.isNull(), scope)
        return F.struct(
            level.alias("level"), digest.alias("digest"), F.length(words).alias("chars")
        )

    boundaries = F.filter(
        F.sequence(F.lit(0), F.size(lines)),
        lambda i: ~level_at(i).eqNullSafe(level_at(i - 1)),
    )
    line_passages = F.transform(
        lines, lambda line: hash_passage(line["level"], line["words"])
    )
    passages = F.concat(line_passages, evaluate_once(boundaries, hash_paragraphs))
    return F.filter(
        passages, lambda passage: passage["level"].isNotNull() & (passage["chars"] > 0)
    )


def _hash_quote_histories(lines: Column, scope: Column) -> Column:
    """Compute a `digest` of all text at each `level` plus its nested quotes, covering `levels` levels in total.

    A reply may omit any number of the deepest levels, so unquoted text gets one digest per possible nesting depth.
    """

    def hash_level(level: Column) -> Column:
        non_blank = F.filter(
            lines, lambda line: (line["level"] == level) & (line["words"] != "")
        )
        return F.struct(
            level.alias("level"),
            F.xxhash64(F.array_join(non_blank["words"], " ")).alias("digest"),
        )

    def build_histories(level_hashes: Column) -> Column:
        def build_histories_from(first: Column, index: Column) -> Column:
            def hash_history(count: Column) -> Column:
                digest = F.xxhash64(
                    F.slice(level_hashes, index + 1, count)["digest"],
                    scope.isNull(),
                    scope,
                )
                return F.struct(
                    first["level"].alias("level"),
                    digest.alias("digest"),
                    count.alias("levels"),
                )

            max_count = F.size(level_hashes) - index
            counts = F.when(
                first["level"] == 0, F.sequence(F.lit(1), max_count)
            ).otherwise(F.array(F.lit(2), max_count))
            return F.transform(
                F.filter(F.array_distinct(counts), lambda n: n.between(2, max_count)),
                hash_history,
            )

        return F.flatten(F.transform(level_hashes, build_histories_from))

    levels = F.sort_array(
        F.array_distinct(F.filter(lines, lambda line: line["words"] != "")["level"])
    )
    return evaluate_once(F.transform(levels, hash_level), build_histories)


def _choose_parents(parsed: DataFrame, min_chars: int) -> DataFrame:
    """Select the best parent for each reply, returning `message_id`, `order`, `parent_id` and `quote_level`."""
    passages, histories = (
        parsed.select(
            "message_id", F.struct("sent", "message_id").alias("order"), F.inline(name)
        )
        for name in ("passages", "histories")
    )
    passage_votes = checkpoint(
        _compute_parent_votes(passages, F.col("chars") >= min_chars)
    )
    # Identify a nested quote by its original message, which is stable even if the quote is trimmed further.
    context = passage_votes.groupBy(
        "message_id", (F.col("level") - 1).alias("level")
    ).agg(
        F.max(F.struct("is_telling", "weight", "original"))["original"].alias(
            "answered"
        )
    )
    with_context = passages.join(context, ["message_id", "level"]).withColumn(
        "digest", F.xxhash64("digest", "answered")
    )
    history_votes = _join_originals(histories).withColumn("is_telling", F.lit(True))
    votes = (
        passage_votes.unionByName(_compute_parent_votes(with_context, F.lit(True)))
        .unionByName(history_votes, allowMissingColumns=True)
        .groupBy("message_id", "order", "level", "original")
        .agg(
            F.max("is_telling").alias("is_telling"),
            F.max("levels").alias("levels"),
            F.sum("weight").alias("weight"),
        )
    )
    best = F.max(
        F.struct(
            "is_telling",
            (-F.col("level")).alias("nearness"),
            "levels",
            "weight",
            "original",
        )
    )
    return (
        votes.groupBy("message_id", "order")
        .agg(best.alias("best"))
        .selectExpr(
            "message_id",
            "`order`",
            "best.original.message_id AS parent_id",
            "-best.nearness AS quote_level",
        )
    )


def _compute_parent_votes(passages: DataFrame, is_strong: Column) -> DataFrame:
    """Sum the match `weight` per message, level and `original`, setting `is_telling` if any match is strong."""
    return (
        _join_originals(passages)
        .groupBy("message_id", "order", "level", "original")
        .agg(
            F.bool_or(is_strong).alias("is_telling"),
            F.sum(F.ceil(F.col("chars") / F.col("said"))).alias("weight"),
        )
    )


def _join_originals(hashed: DataFrame) -> DataFrame:
    """Join quoted rows to their earlier `original` on digest. `said` is the number of unquoted occurrences."""
    # Aggregate to one row per digest so the join produces at most one row per quote.
    originals = (
        hashed.filter("level = 0")
        .groupBy("digest")
        .agg(F.min("order").alias("original"), F.count("*").alias("said"))
    )
    return (
        hashed.filter("level > 0")
        .join(prepare_for_skewed_join(originals), "digest")
        .filter("original < `order`")
    )


def _assign_threads(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each message its thread and conversation by pointer jumping, in O(log(max depth)) iterations.

    A pending row covers the path of `depth` links up to its `ancestor`, and each iteration appends the ancestor's own
    path. Parents precede their replies, so there are no cycles. A resolved row that no row references will never be
    referenced again, so the cost of an iteration is proportional to the number of pending rows.
    """
    first_replies = links.groupBy("parent_id").agg(
        F.min("order")["message_id"].alias("message_id")
    )
    starts_conversation = F.col("continues").isNull()
    rows = checkpoint(
        ids.join(links.drop("order"), "message_id", "left")
        .join(
            first_replies.select("message_id", F.lit(True).alias("continues")),
            "message_id",
            "left",
        )
        .select(
            *("message_id", "parent_id", "quote_level"),
            F.col("parent_id").alias("ancestor"),
            F.col("message_id").alias("thread_id"),
            F.col("parent_id").isNotNull().cast("long").alias("depth"),
            F.when(starts_conversation, F.col("message_id")).alias("conversation_id"),
            F.when(starts_conversation, F.lit(0).cast("long")).alias("turn"),
        )
    )
    resolved = [rows.filter("ancestor IS NULL")]
    while not (pending := rows.filter("ancestor IS NOT NULL")).isEmpty():
        ancestors = rows.select(
            F.col("message_id").alias("ancestor"),
            F.struct("ancestor", "thread_id", "depth", "conversation_id", "turn").alias(
                "above"
            ),
        )
        advanced = pending.join(ancestors, "ancestor").selectExpr(
            *(
                "message_id",
                "parent_id",
                "quote_level",
                "above.ancestor",
                "above.thread_id",
            ),
            "depth + above.depth AS depth",
            "coalesce(conversation_id, above.conversation_id) AS conversation_id",
            "coalesce(turn, depth + above.turn) AS turn",
            "true AS advanced",
        )
        ancestor_ids = pending.select(F.col("ancestor").alias("message_id")).distinct()
        resolved_ancestors = rows.filter("ancestor IS NULL").join(
            ancestor_ids, "message_id", "left_semi"
        )
        next_rows = checkpoint(
            advanced.unionByName(resolved_ancestors, allowMissingColumns=True)
        )
        resolved.append(
            next_rows.filter("advanced AND ancestor IS NULL").drop("advanced")
        )
        rows = next_rows.drop("advanced")
    return union_all(resolved).drop("ancestor")
