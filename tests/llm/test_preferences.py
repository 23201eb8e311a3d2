"""Tests for preference pair formatting against a reference formatter. All conversations are synthetic."""

import random
from os.path import commonprefix

import pytest

from tableferry.llm.preferences import ChatTemplate, format_preferences
from tests.support import to_multiset, physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("[", "] ", "'${end}\\", trained_role="bot")


def render_turns(turns):
    return "".join(f"[{role}] {text}{SIMPLE_TEMPLATE.turn_end}" for role, text in turns)


def test_common_prefix_is_rendered_once_as_prompt(frame):
    prefix = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi 😀")]
    chosen = frame(
        TURN_SCHEMA,
        (1, 4, "assistant", "Bye"),
        (1, 2, "assistant", "Hi"),
        (1, 3, "user", "😀"),
        *prefix,
    )
    result = format_preferences(
        chosen, frame(TURN_SCHEMA, *prefix, (1, 2, "assistant", "No"))
    )
    assert result.first().asDict() == {
        "pair_id": 1,
        "part": 0,
        "prompt": "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi 😀<|im_end|>\n",
        "chosen": (
            "<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
        ),
        "rejected": "<|im_start|>assistant\nNo<|im_end|>\n",
        "chosen_mask": [(22, 35), (86, 100)],
        "rejected_mask": [(22, 35)],
        "prompt_turns": 2,
        "chosen_turns": 3,
        "rejected_turns": 1,
        "problem": None,
    }
    assert not any(
        keyword in physical_plan(result)
        for keyword in ("Python", "Pandas", "MapInArrow")
    )


@pytest.mark.parametrize("turns_per_part", [2, 1024])
def test_concatenated_parts_match_reference_formatter(frame, turns_per_part):
    rng = random.Random(11)

    def random_turns():
        return [
            (rng.choice(["bot", "user"]), rng.choice(["", "é😀", "yes"]))
            for _ in range(rng.randrange(5))
        ]

    pairs = [
        (prefix + random_turns(), prefix + random_turns())
        for prefix in (random_turns() for _ in range(300))
    ]
    sides = (
        [
            (n, pos, *turn)
            for n, pair in enumerate(pairs)
            for pos, turn in enumerate(pair[s])
        ]
        for s in (0, 1)
    )
    chosen, rejected = (frame(TURN_SCHEMA, *side) for side in sides)
    result = sorted(
        format_preferences(
            chosen, rejected, SIMPLE_TEMPLATE, turns_per_part=turns_per_part
        ).collect()
    )
    for pair_id, pair in enumerate(pairs):
        parts, prompt_turns = [
            row for row in result if row.pair_id == pair_id
        ], commonprefix(pair)
        assert "".join(part.prompt for part in parts) == render_turns(prompt_turns)
        targets_by_side = [
            [
                text + SIMPLE_TEMPLATE.turn_end
                for role, text in turns[len(prompt_turns) :]
                if role == "bot"
            ]
            for turns in pair
        ]
        for side, turns, targets in zip(("chosen", "rejected"), pair, targets_by_side):
            assert "".join(part[side] for part in parts) == render_turns(
                turns[len(prompt_turns) :]
            )
            assert [
                part[side][start:end]
                for part in parts
                for start, end in part[f"{side}_mask"]
            ] == targets
        problems = {
            "unpaired": not all(pair),
            "identical": pair[0] == pair[1],
            "nothing_to_train": not all(targets_by_side),
        }
        assert {part.problem for part in parts} <= {
            next(filter(problems.get, problems), None)
        }


def test_handles_nulls_duplicate_rows_and_long_turns(frame):
    long_text = "word " * 300_000
    prefix = [(1, 0, None, None), (1, 1, "user", "a"), (1, 1, "user", "a")]
    schema = f"{TURN_SCHEMA}, side int, part int, pair_id int"
    chosen = frame(
        schema, *((*row, 1, 2, 3) for row in [*prefix, (1, 2, "bot", long_text)])
    )
    (row,) = format_preferences(
        chosen, frame(TURN_SCHEMA, *prefix[:2], (1, 2, "bot", "")), SIMPLE_TEMPLATE
    ).collect()
    assert row.prompt == render_turns([("unknown", ""), ("user", "a")])
    assert (row.chosen, row.rejected, row.problem) == (
        render_turns([("bot", long_text)]),
        render_turns([("bot", "")]),
        None,
    )


def test_turns_with_null_or_conflicting_keys_are_returned_unaggregated(frame):
    ambiguous_turns = [
        (conv_id, turn, "bot", str(n))
        for conv_id, turn in ((None, 0), (1, None), (2, 0))
        for n in range(50)
    ]
    result = format_preferences(
        frame(TURN_SCHEMA, *ambiguous_turns), frame(TURN_SCHEMA), SIMPLE_TEMPLATE
    ).select("pair_id", "chosen", "problem")
    assert to_multiset(result) == to_multiset(
        (row[0], render_turns([row[2:]]), "ambiguous") for row in ambiguous_turns
    )


def test_empty_input_produces_no_pairs(frame):
    assert format_preferences(frame(TURN_SCHEMA), frame(TURN_SCHEMA)).collect() == []
