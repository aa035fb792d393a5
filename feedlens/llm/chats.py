"""Convert reply trees into formatted conversations with a loss mask.

Paths are traversed by pointer doubling, so the number of self-joins is logarithmic in thread depth.
Only IDs and scores are shuffled in those joins.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    length,
    lit,
    max_by,
    nanvl,
    nullifzero,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    row_number,
    struct,
    transform,
    when,
    zeroifnull,
)

from feedlens.lineage import materialize_and_measure
from feedlens.llm.corpus import checkpoint_and_release_shuffles
from feedlens.operators.joins import salted_join

_MESSAGE_KEY = ["tree_id", "message_id"]


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens that start a conversation and delimit each role's turns.

    For roles not in ``roles``, the three ``other`` tokens delimit the role name and the text. Text
    is escaped by doubling backslashes and inserting a backslash after the first character of any
    special token. A special token must not start inside another, contain a backslash or be a single
    character.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYSTEM]", "[/SYSTEM]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[ANSWER]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        special_tokens = {
            self.begin,
            *self.other,
            *(t for pair in self.roles.values() for t in pair),
        }
        patterns = (
            f"{re.escape(t[0])}(?={re.escape(t[1:])})"
            for t in sorted(special_tokens)
            if t
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def _by_role(self, role: Column, token_index: int, default: Column) -> Column:
        role_cases = (
            when(role == name, pair[token_index]) for name, pair in self.roles.items()
        )
        return coalesce(*role_cases, default)

    def opening(self, role: Column) -> Column:
        fallback = concat(lit(self.other[0]), self.escape(role), lit(self.other[1]))
        return self._by_role(role, 0, fallback)

    def closing(self, role: Column) -> Column:
        return self._by_role(role, 1, lit(self.other[2]))

    def turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""
        prefix, separator, suffix = map(re.escape, self.other)
        openings, closings = (
            "|".join(map(re.escape, tokens)) for tokens in zip(*self.roles.values())
        )
        pattern = (
            f"(?s)(?:{openings}|{prefix}(.*?){separator})(.*?)(?:{closings}|{suffix})"
        )

        def parse_turn(turn: Column) -> Column:
            name, text = (
                self.unescape(regexp_extract(turn, pattern, n)) for n in (1, 2)
            )
            role_cases = (
                when(turn.startswith(pair[0]), role)
                for role, pair in self.roles.items()
            )
            return struct(coalesce(*role_cases, name).alias("role"), text.alias("text"))

        return transform(regexp_extract_all(formatted, lit(pattern), 0), parse_turn)

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by ``loss_spans``."""

        def extract_span(span: Column) -> Column:
            start = span.start.cast("int")
            end = span.end.cast("int")
            return self.unescape(formatted.substr(start + 1, end - start))

        return array_join(transform(loss_spans, extract_span), "")


def as_reply_trees(turns_df: DataFrame) -> DataFrame:
    """Convert flat conversations (``conv_id``, ``turn``, ``role``, ``text``) to single-branch trees.

    Each row becomes a reply to the previous row, and duplicates are kept. Rows with a null ``turn``
    sort last, and ties are broken by role and text.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    message_id = row_number().over(turn_window).alias("message_id")
    return turns_df.select(
        col("conv_id").alias("tree_id"), message_id, "role", "text"
    ).withColumns({"parent_id": nullifzero(col("message_id") - 1), "score": lit(0.0)})


def _deduplicate_messages(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Keep one row per message key, choosing the maximum when ordered by ``columns``."""
    return (
        messages_df.select(*_MESSAGE_KEY, *columns)
        .dropna(subset=_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY)
        .agg(F.max(struct(*columns)).alias("row"))
        .select(*_MESSAGE_KEY, "row.*")
    )


def _build_ancestor_tables(messages_df: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables: table ``k`` maps each message to its ``2**k``-th ancestor.

    ``above`` is the ancestor's ID, or null past the root. ``depth`` and ``total`` are the message
    count and score sum along the path to that ancestor.
    """
    ancestors_df = messages_df.select(
        *_MESSAGE_KEY,
        col("parent_id").cast(messages_df.schema["message_id"].dataType).alias("above"),
        lit(1).cast("long").alias("depth"),
        nanvl(zeroifnull(col("score").cast("double")), lit(0.0)).alias("total"),
    )
    tables, prev_active_count = [], None
    while True:
        ancestors_df, metrics = materialize_and_measure(
            ancestors_df, climbing=count("above")
        )
        tables.append(ancestors_df)
        # In a tree, each iteration resolves at least one message to its root. If the count stops
        # falling, the remaining messages are on or below a cycle.
        if metrics["climbing"] in (0, prev_active_count):
            return tables
        prev_active_count = metrics["climbing"]
        next_hop_df = ancestors_df.toDF(
            "tree_id", "above", "next", "more_depth", "more_total"
        )
        active_df = ancestors_df.filter(col("above").isNotNull())
        doubled_df = salted_join(
            active_df, next_hop_df, ["tree_id", "above"], "left"
        ).select(
            *_MESSAGE_KEY,
            "next",
            col("depth") + zeroifnull("more_depth"),
            col("total") + zeroifnull("more_total"),
        )
        ancestors_df = (
            ancestors_df.filter(col("above").isNull())
            .union(doubled_df)
            .repartition(*_MESSAGE_KEY)
        )


def select_best_paths(messages_df: DataFrame, max_branches: int) -> DataFrame:
    """Return one row per message on each tree's top root-to-leaf paths, with 1-based ``depth``."""
    edges_df = checkpoint_and_release_shuffles(
        _deduplicate_messages(messages_df, "score", "parent_id")
    )
    *ancestor_tables, root_paths_df = _build_ancestor_tables(edges_df)
    parents_df = edges_df.select(
        "tree_id", col("parent_id").alias("message_id")
    ).distinct()
    mean_score = col("total") / col("depth")
    rank_window = Window.partitionBy("tree_id").orderBy(
        mean_score.desc(), desc("depth"), "message_id"
    )
    path_nodes_df = checkpoint_and_release_shuffles(
        root_paths_df.filter(col("above").isNull())
        .join(parents_df, _MESSAGE_KEY, "anti")
        .withColumn("branch", row_number().over(rank_window))
        .filter(col("branch") <= max_branches)
        .select(*_MESSAGE_KEY, "depth", "branch", mean_score.alias("score"))
    )
    # Each distance from the leaf has a unique binary representation, so each message is added once.
    for level, ancestors_df in reversed(list(enumerate(ancestor_tables))):
        new_nodes_df = (
            path_nodes_df.filter(col("depth") > 2**level)
            .join(ancestors_df.select(*_MESSAGE_KEY, "above"), _MESSAGE_KEY)
            .select("tree_id", "above", col("depth") - 2**level, "branch", "score")
        )
        path_nodes_df = checkpoint_and_release_shuffles(
            path_nodes_df.union(new_nodes_df).repartition(*_MESSAGE_KEY)
        )
    return path_nodes_df


def format_reply_trees(
    messages_df: DataFrame, max_branches: int = 1, template: ChatTemplate | None = None
) -> DataFrame:
    """Format each tree's top ``max_branches`` root-to-leaf paths as one conversation per path.

    The input has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Paths are ranked by mean score, with ties broken by longer path and then by smaller leaf ID.
    The output has ``tree_id``, ``branch`` (1-based), ``leaf_id``, ``score``, ``n_turns``, the
    ``formatted`` text, and ``loss_spans``: the ``start`` and ``end`` offsets, in code points, of
    each of the trained role's messages within that text.

    A null role or text is treated as empty, and a null score as 0. Text is never truncated. A
    message with a null or missing parent is a root. Messages with null IDs or cyclic ancestry are
    excluded. For duplicate IDs, the highest-scoring row is kept. Other columns are ignored.
    """
    template = template or ChatTemplate()
    contents_df = _deduplicate_messages(
        messages_df, "score", "parent_id", "role", "text"
    ).drop("score", "parent_id")
    role = nvl("role", lit(""))
    text = nvl("text", lit(""))
    path_key = ["tree_id", "branch"]
    running_window = (
        Window.partitionBy(*path_key)
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end_offset = (
        len(template.begin)
        + F.sum(length("turn")).over(running_window)
        - length("closing")
    )
    span = struct((col("end") - col("size")).alias("start"), "end")
    sorted_turns = array_sort(collect_list(struct("depth", "turn")))
    return (
        select_best_paths(messages_df, max_branches)
        .join(contents_df, _MESSAGE_KEY)
        .withColumns({"body": template.escape(text), "closing": template.closing(role)})
        .withColumn("turn", concat(template.opening(role), "body", "closing"))
        .withColumns(
            {"size": length("body"), "is_trained": role == template.trained_role}
        )
        .withColumn("end", end_offset)
        .groupBy(*path_key)
        .agg(
            max_by("message_id", "depth").alias("leaf_id"),
            F.max("score").alias("score"),
            count("*").alias("n_turns"),
            array_join(sorted_turns["turn"], "").alias("formatted"),
            array_sort(collect_list(when(col("is_trained"), span))).alias("loss_spans"),
        )
        .withColumn("formatted", concat(lit(template.begin), "formatted"))
    )
