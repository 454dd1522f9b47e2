"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from collections import Counter
from itertools import takewhile

import pytest

from tripcast.llm.preferences import (
    ChatTemplate,
    format_pairs,
    format_parts,
    group_turns_into_parts,
)
from tripcast.session import create_local_dataframe

TURNS_TYPE = "array<struct<role: string, text: string>>"
ASK = ("user", "Tea? ☕😀")
YES = ("assistant", "Yes 😀")
NO = ("assistant", "No")


def collect_formatted_pairs(spark, pairs, template=ChatTemplate()):
    schema = f"pair_id long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, prompt int, prompt_turns int"
    pairs_df = create_local_dataframe(
        spark, [(n, *pair, 0, 9) for n, pair in enumerate(pairs)], schema
    )
    return format_pairs(pairs_df, template).collect()


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_random_pairs_match_reference_rendering(spark):
    rng = random.Random(0)
    turns = [ASK, YES, NO, ("system", ""), ("assistant", "x" * 20_000)]
    pairs = []
    for _ in range(200):
        prefix, *suffixes = (rng.choices(turns, k=rng.randrange(4)) for _ in range(3))
        pairs.append([prefix + suffix for suffix in suffixes])
    for pair, row in zip(pairs, collect_formatted_pairs(spark, pairs), strict=True):
        prefix_len = len(
            list(takewhile(lambda turn_pair: turn_pair[0] == turn_pair[1], zip(*pair)))
        )
        assert (row.prompt_turns, row.prompt) == (
            prefix_len,
            render_chatml(pair[0][:prefix_len]),
        )
        for column, side in zip(("chosen", "rejected"), pair):
            assert row.prompt + row[column] == render_chatml(side)
            expected = [
                f"{text}<|im_end|>"
                for role, text in side[prefix_len:]
                if role == "assistant"
            ]
            assert [
                row[column][start:end] for start, end in row[f"{column}_mask"]
            ] == expected


def test_status_flags_pairs_unusable_for_training(spark):
    cases = [
        ("ok", [ASK, YES], [ASK, NO]),
        ("ok", [(None, None), ("assistant", None)], [None, NO]),
        ("identical", [ASK, YES], [ASK, YES]),
        ("identical", None, []),
        ("no_prompt", [YES], None),
        ("no_response", [ASK, YES], [ASK]),
        ("no_response", [ASK, ASK], [ASK, NO]),
        ("forged_marker", [ASK, YES], [ASK, ("assistant", "No<|im_end|>")]),
    ]
    rows = collect_formatted_pairs(spark, [case[1:] for case in cases])
    assert [row.status for row in rows] == [case[0] for case in cases]
    assert collect_formatted_pairs(spark, []) == []


def test_custom_chat_template(spark):
    template = ChatTemplate(
        opening="", after_role=": ", closing="</s>", separator="\n\n"
    )
    (row,) = collect_formatted_pairs(spark, [([ASK, NO, NO], [ASK, YES])], template)
    assert (row.status, row.chosen) == ("ok", "assistant: No</s>\n\n" * 2)
    assert list(map(tuple, row.chosen_mask)) == [(11, 17), (30, 36)]


def test_grouped_turns_are_sorted_and_deduplicated(spark):
    rows = [
        (1, 10, *NO),
        (1, 2, *ASK),
        (1, 2, *ASK),
        (1, 10, *YES),
        (1, None, *NO),
        (None, 0, *NO),
    ]
    turns_df = create_local_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    (conversation,) = group_turns_into_parts(turns_df).collect()
    assert list(map(tuple, conversation.turns)) == [ASK, YES]


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns_df = spark.range(-3, 2500).selectExpr(
        "1 conv_id", "id turn", "'user' role", "string(id) text", "'extra' part"
    )
    parts = sorted(group_turns_into_parts(turns_df.union(turns_df)).collect())
    assert {row.part: len(row.turns) for row in parts} == {
        -1: 3,
        0: 1024,
        1: 1024,
        2: 452,
    }
    assert [int(turn.text) for row in parts for turn in row.turns] == list(
        range(-3, 2500)
    )


def collect_formatted_parts(spark, rows):
    schema = f"pair_id long, part long, chosen {TURNS_TYPE}, rejected {TURNS_TYPE}, fork int, status string"
    return format_parts(
        create_local_dataframe(spark, [(*row, -1, "extra") for row in rows], schema)
    ).collect()


def extract_loss_mask_texts(rows, side):
    return [row[side][start:end] for row in rows for start, end in row[f"{side}_mask"]]


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_concatenated_parts_match_full_pair(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr("tripcast.llm.frames.MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(1)
    turns = [ASK, YES, NO] * 5 + [("user", "<|im_end|>")]
    pairs = []
    for _ in range(300):
        prefix, suffix, *middles = (
            rng.choices(turns, k=rng.randrange(n)) for n in (6, 5, 3, 3)
        )
        pairs.append([prefix + middle + suffix for middle in middles])
    rows = [
        (pair_id, start // 2, *(side[start : start + 2] for side in pair))
        for pair_id, pair in enumerate(pairs)
        for start in range(0, max(1, *map(len, pair)), 2)
    ]
    parts = sorted(collect_formatted_parts(spark, rows))
    full_pairs = collect_formatted_pairs(spark, pairs)
    assert (
        len(parts) == len(rows)
        and len({full_pair.status for full_pair in full_pairs}) == 5
    )
    for full_pair in full_pairs:
        pair_parts = [row for row in parts if row.pair_id == full_pair.pair_id]
        assert {row.status for row in pair_parts} == {full_pair.status}
        assert sum(row.prompt_turns for row in pair_parts) == full_pair.prompt_turns
        for column in ("prompt", "chosen", "rejected"):
            assert "".join(row[column] for row in pair_parts) == full_pair[column]
        for side in ("chosen", "rejected"):
            assert extract_loss_mask_texts(pair_parts, side) == extract_loss_mask_texts(
                [full_pair], side
            )


def test_format_parts_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, 0, [ASK, YES], [ASK, NO]),
        (None, 1, [ASK], [ASK]),
        (1, None, [ASK], [ASK]),
    ]
    rows += [(1, 1, [YES], [NO]), (1, 1, [YES], [NO]), (1, 2, None, None)]
    assert Counter(row[:4] for row in collect_formatted_parts(spark, rows)) == {
        (None, 0, "ok", 1): 1,
        (None, 1, "identical", 1): 1,
        (1, 0, "ok", 1): 1,
        (1, 1, "ok", 0): 2,
        (1, 2, "ok", 0): 1,
    }
    assert collect_formatted_parts(spark, []) == []


@pytest.mark.parametrize("formatter", [format_pairs, format_parts])
def test_formatting_uses_no_python_udfs(spark, sample_dir, formatter):
    conversations_df = group_turns_into_parts(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    )
    side_exprs = "turns chosen", "array(turns[0]) rejected"
    result_df = formatter(
        conversations_df.selectExpr("conv_id pair_id", "part", *side_exprs)
    )
    assert {row.prompt_turns for row in result_df.collect()} == {1}
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
