"""Tests for branch selection and chat template round trips. All chat turns are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from plantfeed.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    extract_target_text,
    parse_turns,
)
from plantfeed.llm.reply_trees import (
    as_reply_chains,
    as_reply_trees,
    format_best_branches,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support.compare import assert_same_rows, to_sorted_rows

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TRANSCRIPTS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _make_adversarial_text(seed):
    fragments = [
        *CONTROL_STRINGS,
        "\\",
        "\n",
        "\r",
        "<",
        "|",
        ">",
        "/",
        "s",
        "$1",
        "🙂",
    ]
    return "".join(Random(seed).choices(fragments, k=seed % 9))


def _round_trip_texts(spark, messages, max_branches=1):
    formatted = format_best_branches(
        as_reply_trees(table(spark, messages, MESSAGES_SCHEMA)), max_branches
    )
    return formatted.withColumn("texts", parse_turns(F.col("text"))["text"])


@pytest.mark.parametrize("branches", [2, None])
def test_selects_highest_scoring_branches(spark, branches):
    rng, rows, expected = Random(0), [], []
    for tree_id, max_parent_offset in [(1, 2), (2, 60), (None, 8)]:
        parents = {
            n: rng.randrange(max(0, n - max_parent_offset), n) if n else None
            for n in range(60)
        }
        scores = {n: float(rng.randint(0, 2)) for n in parents}
        rows += [(tree_id, n, parents[n], "user", str(n), scores[n]) for n in parents]
        paths = {None: []}
        for n, parent in parents.items():
            paths[n] = [*paths[parent], n]
        mean_scores = {
            n: sum(map(scores.get, paths[n])) / len(paths[n]) for n in parents
        }
        leaves = parents.keys() - parents.values()
        best_leaves = sorted(
            leaves, key=lambda n: (-mean_scores[n], -len(paths[n]), n)
        )[:branches]
        expected += [
            (tree_id, n, mean_scores[n], list(map(str, paths[n]))) for n in best_leaves
        ]
    result = _round_trip_texts(spark, rows, branches)
    assert_same_rows(
        result.select("tree_id", "leaf_id", "path_score", "texts"), expected
    )


def test_handles_malformed_trees(spark):
    rows = [
        (1, 1, 99, "user", "orphan", None),
        (1, 2, 1, "assistant", "first version", float("nan")),
        (1, 2, 1, "assistant", "second version", 0.0),
        (2, 1, 2, "user", "cycle", 1.0),
        (2, 2, 1, "user", "cycle", 1.0),
        (2, 3, 2, "user", "below the cycle", 1.0),
        (2, 4, 4, "user", "own parent", 1.0),
        (3, None, None, None, None, 1.0),
    ]
    result = _round_trip_texts(spark, rows).select("tree_id", "texts")
    assert to_sorted_rows(result) == [(1, ["orphan", "first version"]), (3, [""])]


def test_transcripts_round_trip_through_chat_template(spark):
    turns = {
        1: [
            (
                ["user", "assistant", _make_adversarial_text(n)][n % 3],
                _make_adversarial_text(n + 1),
            )
            for n in range(1100)
        ],
        2: [
            ("user", "x" * 100_000),
            ("assistant", None),
            (None, "é"),
            ("assistant", "y" * 70_000),
        ],
        None: [("assistant", "said twice")],
    }
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, conv_turns in turns.items()
        for n, turn in enumerate(conv_turns)
    ]
    rows += [(None, 0, "assistant", "said twice"), (None, None, "user", "no turn")]
    turns[None] += [row[2:] for row in rows[-2:]]
    input_df = with_conflicting_columns(
        table(spark, Random(1).sample(rows, len(rows)), TRANSCRIPTS_SCHEMA)
    )
    text, spans = F.col("text"), F.col("loss_spans")
    formatted = format_best_branches(as_reply_chains(input_df))
    result = formatted.select(
        "tree_id", parse_turns(text), extract_target_text(text, spans)
    ).collect()
    assert len(result) == len(turns)
    for conv_id, parsed, target_text in result:
        assert parsed == [
            (role or "", content or "") for role, content in turns[conv_id]
        ]
        assert target_text == "".join(
            content or "" for role, content in turns[conv_id] if role == "assistant"
        )


def test_transcript_formatting_uses_single_shuffle(spark):
    rows = [(1, 0, "user", "hello"), (1, 1, "assistant", "hello to you")]
    formatted = format_best_branches(
        as_reply_chains(table(spark, rows, TRANSCRIPTS_SCHEMA))
    )
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_escaped_text_has_no_control_string(spark):
    texts = table(spark, zip(map(_make_adversarial_text, range(500))), "text string")
    for (escaped,) in texts.select(escape(F.col("text"))).collect():
        assert not any(control in escaped for control in CONTROL_STRINGS)
