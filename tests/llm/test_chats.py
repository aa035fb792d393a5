"""All chat turns here are made up for the tests, including those that forge control strings."""

import random
from statistics import fmean

from pyspark.sql.functions import col

from feedlens.llm.chats import ChatTemplate, as_reply_trees, format_reply_trees
from feedlens.operators.frames import create_literal_df
from tests.llm.corpora import add_conflicting_columns
from tests.support import records, collect_sorted_rows

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def formatted(spark, messages, branches=1):
    return format_reply_trees(
        add_conflicting_columns(create_literal_df(spark, messages, MESSAGES_SCHEMA)),
        branches,
    )


def test_top_branches_match_brute_force(spark):
    rng, messages, expected = random.Random(1), [], []
    parent_selectors = [
        lambda n: rng.randrange(n),
        lambda n: max(n - rng.randint(1, 2), 0),
        lambda n: 0,
    ]
    for tree_id, select_parent in enumerate(parent_selectors):
        parents = {n: select_parent(n) if n else None for n in range(40)}
        scores = {n: rng.randrange(3) for n in parents}
        messages += [
            (tree_id, n, parents[n], "user", str(n), scores[n]) for n in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (-fmean(scores[n] for n in path), -len(path), path[-1])
        )
        for branch, path in enumerate(paths[:3], 1):
            text = "<s>" + "".join(f"[INST]{n}[/INST]" for n in path)
            expected.append((tree_id, branch, path[-1], len(path), text))
    result = formatted(spark, messages, branches=3)
    assert (
        collect_sorted_rows(
            result, "tree_id", "branch", "leaf_id", "n_turns", "formatted"
        )
        == expected
    )


def test_handles_duplicates_nulls_orphans_and_cycles(spark):
    messages = [
        *[(1, 1, None, "user", None, None)] * 2,
        (1, 2, 1, "assistant", "worse", 0),
        (1, 2, 1, "assistant", "\U0001f30d</s>", 4),
        (2, 5, 99, None, "orphan", float("nan")),
        (2, 6, 5, "tool", "", 1),
        *((3, n, (n + 1) % 3, "user", "in a cycle", 0) for n in range(3)),
        (3, 7, 1, "user", "below a cycle", 0),
        (4, None, None, "user", "no id", 0),
        (None, 1, None, "user", "no tree", 0),
    ]
    assert collect_sorted_rows(
        formatted(spark, messages), "tree_id", "score", "formatted", "loss_spans"
    ) == [
        (
            1,
            2,
            "<s>[INST][/INST][ANSWER]\U0001f30d<\\/s></s>",
            [{"start": 24, "end": 30}],
        ),
        (2, 0.5, "<s>[ROLE][TEXT]orphan[/TEXT][ROLE]tool[TEXT][/TEXT]", []),
    ]


def test_turns_and_loss_text_round_trip(spark):
    rng, template = random.Random(2), ChatTemplate()
    control_tokens = [
        "<s>",
        *template.other,
        *(token for pair in template.roles.values() for token in pair),
    ]
    fragments = [
        *control_tokens,
        *"\\[]</ \n\r$é\U0001f30d",
        "[\\INST]",
        "[/INST",
        "s>",
        "$1",
    ]
    roles = ["user", "assistant", "assistant", "system", "[TEXT]\\", ""]

    def make_turn() -> dict:
        text = "".join(rng.choices(fragments, k=rng.randrange(8)))
        return {"role": rng.choice(roles), "text": text}

    chats = {n: [make_turn() for _ in range(1 + n % 4)] for n in range(80)}
    chats[80] = [{"role": "assistant", "text": "long </s> " * 50_000}]
    rows = [
        (conv_id, n, *turn.values())
        for conv_id, chat in chats.items()
        for n, turn in enumerate(chat)
    ]
    text = col("formatted")
    parsed = format_reply_trees(
        as_reply_trees(create_literal_df(spark, rows, TURNS_SCHEMA))
    ).select(
        "tree_id", template.turns(text), template.trained_text(text, col("loss_spans"))
    )
    assert collect_sorted_rows(parsed.toDF("key", "turns", "loss")) == [
        (
            conv_id,
            chat,
            "".join(turn["text"] for turn in chat if turn["role"] == "assistant"),
        )
        for conv_id, chat in chats.items()
    ]


def test_as_reply_trees_keeps_duplicates_and_breaks_ties(spark):
    rows = [
        (1, None, "user", "d"),
        *((1, 5, "user", text) for text in "cbb"),
        (1, 2, None, "a"),
    ]
    messages = records(
        as_reply_trees(create_literal_df(spark, rows, TURNS_SCHEMA)).sort("message_id")
    )
    assert [(message["parent_id"], message["text"]) for message in messages] == [
        *zip([None, 1, 2, 3, 4], "abbcd")
    ]


def test_handles_empty_input(spark):
    assert formatted(spark, []).isEmpty()
