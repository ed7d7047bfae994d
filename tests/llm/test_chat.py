"""Tests for chat repair and formatting. All conversations are synthetic."""

import random
import re
from itertools import groupby, product

import pytest
from pyspark.sql.functions import lit

from tierline.llm.chat import ROLES, RepairCosts, ChatTemplate, format_chats, repair

SIMPLE_TEMPLATE = ChatTemplate("<%s>", "</>", "+")
VALID_ROLE_PATTERN = re.compile(r"s?(ua)+")


def make_messages_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def brute_force_min_cost(roles, costs: RepairCosts) -> int:
    """Return the minimum repair cost over all relabelings, all merges and all valid supersequences of the result."""
    candidate_costs = []
    for labels in product(ROLES, repeat=len(roles)):
        label_cost = sum(
            (costs.relabel if role else costs.label)
            for role, label in zip(roles, labels)
            if role != label
        )
        runs = [(label[0], len(list(run))) for label, run in groupby(labels)]
        for merged_sizes in product(*(range(1, size + 1) for _, size in runs)):
            turns = "".join(
                letter * count for (letter, _), count in zip(runs, merged_sizes)
            )
            for valid_turns in (
                prefix + "ua" * n_pairs
                for prefix in ("", "s")
                for n_pairs in range(1, len(roles) + 2)
            ):
                remaining = iter(valid_turns)
                if all(turn in remaining for turn in turns):
                    candidate_costs.append(
                        label_cost
                        + costs.merge * (len(roles) - len(turns))
                        + costs.insert * (len(valid_turns) - len(turns))
                    )
    return min(candidate_costs)


@pytest.mark.parametrize(
    "costs",
    [
        RepairCosts(),
        RepairCosts(merge=5, insert=1, relabel=3),
        RepairCosts(merge=3, insert=4, relabel=1),
    ],
)
def test_repair_returns_valid_sequence_with_minimum_cost(costs):
    for size in range(5):
        for roles in product((*ROLES, None), repeat=size):
            cost, steps = repair(roles, costs=costs)
            assert cost == brute_force_min_cost(roles, costs)
            assert VALID_ROLE_PATTERN.fullmatch(
                "".join(
                    step.role[0] for step in steps if not step.action.endswith("merge")
                )
            )
            assert [step.message for step in steps if step.message is not None] == list(
                range(size)
            )


def test_repair_breaks_ties_by_preserving_earlier_messages():
    costs = RepairCosts(merge=9, insert=4, relabel=4)
    cost, steps = repair(["user", "user", "assistant", "assistant"], costs=costs)
    assert (cost, [step.action for step in steps]) == (
        8,
        ["keep", "insert", "keep", "keep", "insert", "keep"],
    )


def test_format_chats_renders_each_repair_action_and_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 0, "system", "s"),
        (1, 1, " USER ", "q"),
        (1, 2, "assistant", long_text),
    ]
    rows += [
        (2, 0, "user", "q1"),
        (2, 5, "user", "q2"),
        (2, 9, "assistant", "a"),
        (2, 9, "assistant", "a"),
    ]
    rows += [
        (3, 0, "assistant", "100%s"),
        (4, None, "user", None),
        (4, 1, None, "a"),
        (None, 0, "robot", "q"),
    ]
    result = format_chats(
        make_messages_df(spark, rows).withColumn("cut", lit("mine")),
        template=SIMPLE_TEMPLATE,
    ).collect()
    assert {
        row.conv_id: (
            row.part,
            row.text,
            row.repair_cost,
            row.n_merged,
            row.n_relabelled,
            row.n_inserted,
        )
        for row in result
    } == {
        1: (0, f"<system>s</><user>q</><assistant>{long_text}</>", 0, 0, 0, 0),
        2: (0, "<user>q1+q2</><assistant>a</>", 2, 1, 0, 0),
        3: (0, "<user></><assistant>100%s</>", 3, 0, 0, 1),
        4: (0, "<user></><assistant>a</>", 1, 0, 1, 0),
        None: (0, "<user>q</><assistant></>", 4, 0, 1, 1),
    }


@pytest.mark.parametrize("part_size", [3, 8])
def test_split_conversation_renders_same_as_unsplit(spark, part_size):
    rng = random.Random(0)
    turns = [*range(-20, 150), *[60] * 80, *[None] * 40]
    rows = [
        (conv_id, turn, rng.choice((*ROLES, None)), f"[{n}]")
        for conv_id in (*range(12), None)
        for n, turn in enumerate(turns)
    ]
    unsplit = {
        row.conv_id: row
        for row in format_chats(
            make_messages_df(spark, rows), template=SIMPLE_TEMPLATE
        ).collect()
    }
    parts = format_chats(
        make_messages_df(spark, rows), template=SIMPLE_TEMPLATE, part_size=part_size
    )
    parts = parts.orderBy("conv_id", "part").collect()
    assert max(part.n_messages for part in parts) <= 32
    for conv_id, conv_parts in groupby(parts, lambda part: part.conv_id):
        conv_parts = list(conv_parts)
        text = "".join(part.text for part in conv_parts)
        assert (
            sum(part.repair_cost for part in conv_parts) == unsplit[conv_id].repair_cost
        )
        assert text == unsplit[conv_id].text
        for part, next_part in zip(conv_parts, conv_parts[1:]):
            assert part.text.endswith("</>") != next_part.text.startswith("+")
        assert re.fullmatch(
            r"(<system>[^<]*</>)?(<user>[^<]*</><assistant>[^<]*</>)+", text
        )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_messages_df(spark, [])).count() == 0
