"""Test the prompts, completions and loss masks of preference pairs. All chat turns are synthetic."""

import random
from itertools import takewhile

import pytest

from offerline.llm.preferences import ChatTemplate, format_preferences
from tests.builders import make_df
from tests.compare import collect_records
from tests.llm.corpus import generate_prose, with_clashing_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
OPEN, CLOSE = 50256, 50257
PLAIN_TEMPLATE = ChatTemplate("[", "]")


def collect_formatted_preferences(spark, chosen, rejected, **options):
    side_dfs = (
        with_clashing_columns(make_df(spark, side, TURN_SCHEMA))
        for side in (chosen, rejected)
    )
    return collect_records(
        format_preferences(*side_dfs, **options).orderBy("conv_id", "part")
    )


def make_turn_rows(conv_id, turns):
    return [(conv_id, turn_number, *turn) for turn_number, turn in enumerate(turns)]


def render_turns(turns):
    return "".join(f"[{role}\n{text}]\n" for role, text in turns)


def test_loss_mask_selects_only_assistant_responses_after_common_prefix(
    spark, ranks, library_encode
):
    common_turns = [
        ("system", "Be brief."),
        ("user", "2+2?"),
        ("assistant", "4"),
        ("user", "And <|im_end|> 3+3?"),
    ]
    chosen = [("assistant", "6")]
    rejected = [("assistant", "7"), ("user", "Sure?"), ("assistant", "Yes")]
    (row,) = collect_formatted_preferences(
        spark,
        make_turn_rows(1, common_turns + chosen),
        make_turn_rows(1, common_turns + rejected),
    )

    assert (row["usable"], row["prompt_turns"], row["chosen"]) == (
        True,
        4,
        "<|im_start|>assistant\n6<|im_end|>\n",
    )
    assert row["prompt_ids"].count(CLOSE) == 4
    id_to_token = {
        **{rank: token for token, rank in ranks.items()},
        OPEN: b"<|im_start|>",
        CLOSE: b"<|im_end|>",
    }
    for name in ("prompt", "chosen", "rejected"):
        assert (
            b"".join(id_to_token[token_id] for token_id in row[f"{name}_ids"]).decode()
            == row[name]
        )
    target_ids = [
        token_id
        for token_id, is_target in zip(
            row["rejected_ids"], row["rejected_mask"], strict=True
        )
        if is_target
    ]
    assert target_ids == [*library_encode("7"), CLOSE, *library_encode("Yes"), CLOSE]


def test_random_pairs_split_at_longest_common_prefix_across_parts(spark, spread_out):
    rng = random.Random(1)
    turn_choices = [("user", "a"), ("assistant", "a"), ("assistant", "b")]
    pairs = []
    for length in [300, *(rng.randrange(7) for _ in range(60))]:
        common_turns = rng.choices(turn_choices, k=length)
        pairs.append(
            [
                common_turns + rng.choices(turn_choices, k=rng.randrange(4))
                for _ in range(2)
            ]
        )
    sides = (
        [
            turn
            for conv_id, pair in enumerate(pairs)
            for turn in make_turn_rows(conv_id, pair[side])
        ]
        for side in range(2)
    )
    rows = collect_formatted_preferences(
        spark, *sides, template=PLAIN_TEMPLATE, turns_per_part=4
    )

    assert max(row["prompt_turns"] for row in rows) == 4
    for conv_id, (chosen, rejected) in enumerate(pairs):
        prefix_len = len(
            list(
                takewhile(
                    lambda turn_pair: turn_pair[0] == turn_pair[1],
                    zip(chosen, rejected, strict=False),
                )
            )
        )
        expected = {
            "prompt": chosen[:prefix_len],
            "chosen": chosen[prefix_len:],
            "rejected": rejected[prefix_len:],
        }
        parts = [row for row in rows if row["conv_id"] == conv_id]
        for name, turns in expected.items():
            assert "".join(part[name] for part in parts) == render_turns(turns)
        has_both_responses = all(
            "assistant" in dict(expected[side]) for side in ("chosen", "rejected")
        )
        assert all(part["usable"] == has_both_responses for part in parts)


@pytest.mark.parametrize("turns_per_part", [3, 512])
def test_sides_with_different_turn_numbers_share_prompt(spark, turns_per_part):
    common_turns = [("system", "Be brief."), ("user", "2+2?")]
    chosen, rejected = (
        make_turn_rows(1, [*common_turns, ("assistant", answer)]) for answer in "45"
    )
    rejected = [
        (conv_id, 1000 * (turn_number + 1), *turn)
        for conv_id, turn_number, *turn in rejected
    ]
    (row,) = collect_formatted_preferences(
        spark, chosen, rejected, template=PLAIN_TEMPLATE, turns_per_part=turns_per_part
    )
    assert (row["part"], row["usable"], row["prompt"]) == (
        0,
        True,
        render_turns(common_turns),
    )
    assert (row["chosen"], row["rejected"]) == ("[assistant\n4]\n", "[assistant\n5]\n")


def test_turns_with_same_turn_number_are_split_into_parts(spark, spread_out):
    common_rows = [(1, None, "user", f"{i:03d}") for i in range(200)]
    sides = (
        [*common_rows, *common_rows, (1, 0, "assistant", answer)] for answer in "45"
    )
    rows = collect_formatted_preferences(
        spark, *sides, template=PLAIN_TEMPLATE, turns_per_part=8
    )
    assert [(row["prompt_turns"], row["usable"]) for row in rows] == [
        *[(8, True)] * 25,
        (0, True),
    ]
    assert "".join(row["prompt"] for row in rows) == render_turns(
        turn[2:] for turn in common_rows
    )


def test_handles_edge_case_turns(spark):
    long_text = generate_prose(1, 100_000)
    common_rows = [
        (1, None, "system", "first"),
        (1, 0, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
    ]
    common_rows.append((None, 0, "user", "no conversation"))
    rows = collect_formatted_preferences(
        spark,
        [
            *common_rows,
            *common_rows,
            (1, 2, "assistant", long_text),
            (2, 0, "assistant", "alone"),
        ],
        [*common_rows, (1, 2, "assistant", "")],
        template=PLAIN_TEMPLATE,
    )
    prompt = render_turns([("system", "first"), ("", ""), ("user", "a"), ("user", "b")])
    assert [
        (row["prompt"], row["chosen"], row["rejected"], row["usable"]) for row in rows
    ] == [
        (prompt, f"[assistant\n{long_text}]\n", "[assistant\n]\n", True),
        ("", "[assistant\nalone]\n", "", False),
    ]


def test_empty_inputs_return_no_pairs(spark):
    assert collect_formatted_preferences(spark, [], []) == []
