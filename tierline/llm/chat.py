"""Chat formatting with minimum-cost repair of each conversation's role sequence.

A valid conversation is an optional system turn, then user and assistant turns in strict alternation,
ending with the assistant. Dynamic programming over that state machine decides for each message whether
to keep its role, relabel it, merge it into the previous turn, or insert an empty turn before it.

The recurrence is a min-plus matrix product, so it can be split at any message. Very long conversations are
split into parts: their cost matrices determine the boundary states, then each part is repaired independently.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    isnotnull,
    lit,
    lower,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tierline.llm.corpus import materialize
from tierline.operators.frames import join_totals

# Maps each state (the role of the last turn) to the roles that may follow it.
ROLE_TRANSITIONS = {
    "start": ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
STATES = tuple(ROLE_TRANSITIONS)
ROLES = STATES[1:]
FIRST_STATE, LAST_STATE = "start", "assistant"

MESSAGES_PER_PART = 512

REPAIR_PLAN_SCHEMA = "struct<cost: long, steps: array<struct<message: int, role: string, action: string>>>"


class RepairStep(NamedTuple):
    """The action applied to the message at index `message`, or an inserted empty turn if the index is None."""

    message: int | None
    role: str
    action: str


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair action. `label` is the cost of assigning a role to a message with no valid role."""

    merge: int = 2
    insert: int = 3
    relabel: int = 4
    label: int = 1

    @cached_property
    def moves(
        self,
    ) -> dict[tuple[str, str | None], dict[str, tuple[int, tuple[RepairStep, ...]]]]:
        """Map each (state, next message's role) pair to the minimum cost and steps for each reachable state."""
        return {
            (state, role): self._moves(state, role)
            for state in STATES
            for role in (*ROLES, None)
        }

    def _moves(
        self, state: str, role: str | None
    ) -> dict[str, tuple[int, tuple[RepairStep, ...]]]:
        options = []
        for target in ROLES:
            role_changed = target != role
            cost = (self.relabel if role else self.label) * role_changed
            new_turn = RepairStep(0, target, "relabel" if role_changed else "keep")
            if target in ROLE_TRANSITIONS[state]:
                options.append((target, cost, (new_turn,)))
            if target == state:
                options.append(
                    (
                        target,
                        cost + self.merge,
                        (
                            RepairStep(
                                0, target, "relabel_merge" if role_changed else "merge"
                            ),
                        ),
                    )
                )
            for inserted_role in ROLE_TRANSITIONS[state]:
                if target in ROLE_TRANSITIONS[inserted_role]:
                    options.append(
                        (
                            target,
                            cost + self.insert,
                            (RepairStep(None, inserted_role, "insert"), new_turn),
                        )
                    )
        return {
            target: (cost, steps)
            for target, cost, steps in sorted(options, key=lambda option: -option[1])
        }


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters. `opening` has a `%s` placeholder for the role, and `joiner` separates merged messages."""

    opening: str = "<|im_start|>%s\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


def format_chats(
    messages_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_size: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Repair and render conversations from messages with `conv_id`, `turn`, `role` and `text` columns.

    Returns `conv_id`, `part`, `text`, `repair_cost`, the repaired `steps` (`turn`, `role`,
    `action`), and `n_messages`, `n_merged`, `n_relabelled` and `n_inserted`. A conversation of up to
    `part_size` messages produces one row with `part` 0. A longer one produces several rows, whose texts
    concatenate in `part` order to the full rendering. Each part ends with a closing delimiter unless the
    next part merges into its last turn. Ties between equal-cost repairs are broken at the first message
    where they differ: by lower cost for that message, then by role in the order system, user, assistant.

    Messages are ordered by `turn`, nulls first, and then by content hash. Identical rows are
    deduplicated. Roles are trimmed and lower-cased; messages with a null or unknown role are assigned one.
    Null text is treated as empty, and long text is not truncated. Rows with a null `conv_id` form one
    conversation, other columns are ignored, and empty input returns no rows.
    """
    split_df = _split_conversations(messages_df, part_size)
    parts_df = split_df.groupBy("conversation", "cut").agg(
        sort_array(collect_set(struct("turn", "tiebreak", "role", "text"))).alias(
            "messages"
        )
    )
    states_df = materialize(
        _assign_boundary_states(split_df.filter(isnotnull("cut")), costs)
    )
    states_df = states_df.select(
        struct("conv_id").alias("conversation"),
        "cut",
        "part",
        "entry",
        "exit",
        "runs_on",
    )
    parts_df = parts_df.join(states_df, ["conversation", "cut"], "left")

    def plan_repairs(roles: pa.Array, entries: pa.Array, exits: pa.Array) -> pa.Array:
        repairs = map(
            repair,
            roles.to_pylist(),
            entries.to_pylist(),
            exits.to_pylist(),
            [costs] * len(roles),
        )
        step_type = pa.struct(
            [("message", pa.int32()), ("role", pa.string()), ("action", pa.string())]
        )
        return pa.array(
            list(repairs),
            pa.struct([("cost", pa.int64()), ("steps", pa.list_(step_type))]),
        )

    entry = coalesce("entry", lit(FIRST_STATE))
    plan_df = parts_df.withColumn(
        "plan",
        arrow_udf(plan_repairs, REPAIR_PLAN_SCHEMA)("messages.role", entry, "exit"),
    )

    def get_message(step: Column) -> Column:
        return get("messages", step["message"])

    def render_step(step: Column, index: Column) -> Column:
        closing = when(index > 0, template.closing).otherwise("")
        opening = concat(closing, format_string(template.opening, step["role"]))
        return concat_ws(
            "",
            when(step["action"].endswith("merge"), template.joiner).otherwise(opening),
            get_message(step)["text"],
        )

    def count_actions(action: str) -> Column:
        return size(
            F.filter("plan.steps", lambda step: step["action"].contains(action))
        ).cast("long")

    last_closing = when(~col("runs_on").eqNullSafe(True), template.closing)
    return plan_df.select(
        "conversation.conv_id",
        coalesce("part", lit(0)).alias("part"),
        concat_ws("", transform("plan.steps", render_step), last_closing).alias("text"),
        col("plan.cost").alias("repair_cost"),
        transform(
            "plan.steps",
            lambda step: struct(
                get_message(step)["turn"].alias("turn"),
                step["role"].alias("role"),
                step["action"].alias("action"),
            ),
        ).alias("steps"),
        size("messages").cast("long").alias("n_messages"),
        count_actions("merge").alias("n_merged"),
        count_actions("relabel").alias("n_relabelled"),
        count_actions("insert").alias("n_inserted"),
    )


def repair(
    roles: Sequence[str | None],
    entry: str = FIRST_STATE,
    exit_state: str | None = None,
    costs: RepairCosts = RepairCosts(),
) -> tuple[int, list[RepairStep]]:
    """Return the minimum cost and its repair steps from `entry` to `exit_state`, or to a valid ending if None."""
    remaining_costs = _compute_remaining_costs(roles, exit_state, costs)
    state, steps = entry, []
    for index, (_, target) in enumerate(
        _find_min_cost_path(roles, entry, remaining_costs, costs)
    ):
        *inserted_steps, message_step = costs.moves[state, roles[index]][
            STATES[target]
        ][1]
        steps += [
            *inserted_steps,
            RepairStep(index, message_step.role, message_step.action),
        ]
        state = STATES[target]
    return remaining_costs[0][entry], (
        steps if exit_state else steps + _complete_conversation(state, costs)[1]
    )


def _compute_remaining_costs(
    roles: Sequence[str | None], exit_state: str | None, costs: RepairCosts
) -> list[dict]:
    """Return the minimum cost to finish from each state, before each message and after the last one."""
    if exit_state:
        remaining_costs = [
            {state: 0 if state == exit_state else math.inf for state in STATES}
        ]
    else:
        remaining_costs = [
            {state: _complete_conversation(state, costs)[0] for state in STATES}
        ]
    for role in reversed(roles):
        next_costs = remaining_costs[-1]
        state_moves = ((state, costs.moves[state, role].items()) for state in STATES)
        remaining_costs.append(
            {
                state: min(cost + next_costs[to] for to, (cost, _) in moves)
                for state, moves in state_moves
            }
        )
    return remaining_costs[::-1]


def _find_min_cost_path(
    roles: Sequence[str | None],
    entry: str,
    remaining_costs: list[dict],
    costs: RepairCosts,
) -> list[tuple[int, int]]:
    """Return the lexicographically smallest minimum-cost path as one (cost, state index) pair per message."""
    state, path = entry, []
    for role, next_costs in zip(roles, remaining_costs[1:]):
        moves = costs.moves[state, role].items()
        path.append(
            min(
                (cost + next_costs[to], cost, STATES.index(to))
                for to, (cost, _) in moves
            )[1:]
        )
        state = STATES[path[-1][1]]
    return path


def _complete_conversation(
    state: str, costs: RepairCosts
) -> tuple[int, list[RepairStep]]:
    missing_roles = {LAST_STATE: (), "user": ("assistant",)}.get(
        state, ("user", "assistant")
    )
    return costs.insert * len(missing_roles), [
        RepairStep(None, role, "insert") for role in missing_roles
    ]


def _split_conversations(messages_df: DataFrame, part_size: int) -> DataFrame:
    """Add a sortable part key, `cut`, to the messages of long conversations; it is null for all others.

    Each part is a range of turns. A range with too many messages is split further by turn and content hash.
    """
    role = lower(trim("role"))
    df = messages_df.select(
        struct(col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        col("turn").cast("long").alias("turn"),
        when(role.isin(*ROLES), role).alias("role"),
        col("text"),
        xxhash64("role", "text").alias("tiebreak"),
    )
    df = df.withColumn(
        "stretch",
        struct(
            "conversation", expr(f"(turn - pmod(turn, {part_size}))").alias("first")
        ),
    )
    long_conversations_df = (
        df.groupBy("conversation")
        .count()
        .filter(col("count") > part_size)
        .drop("count")
    )
    sizes_df = (
        df.join(long_conversations_df, "conversation", "left_semi")
        .groupBy("stretch")
        .count()
    )
    num_slices = ceil(col("count") / (2 * part_size))
    slice_id = shiftright((shiftright("tiebreak", 32) + (1 << 31)) * num_slices, 32)
    part_key = struct(
        when(num_slices > 1, col("turn")).otherwise(col("stretch.first")).alias("turn"),
        slice_id.alias("slice"),
    )
    return join_totals(df, materialize(sizes_df), "stretch", "left").withColumn(
        "cut", when(isnotnull("count"), part_key)
    )


def _assign_boundary_states(split_df: DataFrame, costs: RepairCosts) -> DataFrame:
    """Number the parts of long conversations and assign each the `entry` and `exit` states of the optimal repair.

    A conversation's task receives only one 4 x 4 matrix per part. Each cell holds a path's cost, its rank among
    the paths from the same state, and whether it starts with a merge. The last part's `exit` is null.
    """

    def compute_cost_matrices(roles: pa.Array) -> pa.Array:
        def iter_matrix_values(part_roles: list) -> Iterator[float]:
            costs_by_exit = [
                _compute_remaining_costs(part_roles, state, costs) for state in STATES
            ]
            for entry in STATES:
                paths = [
                    _find_min_cost_path(part_roles, entry, remaining, costs)
                    for remaining in costs_by_exit
                ]
                for remaining, path in zip(costs_by_exit, paths):
                    first_step = costs.moves[entry, part_roles[0]][STATES[path[0][1]]][
                        1
                    ][0]
                    yield from map(
                        float,
                        (
                            remaining[0][entry],
                            sorted(paths).index(path),
                            "merge" in first_step.action,
                        ),
                    )

        return pa.array(
            [list(iter_matrix_values(part_roles)) for part_roles in roles.to_pylist()],
            pa.list_(pa.float64()),
        )

    roles = sort_array(collect_set(struct("turn", "tiebreak", "role")))["role"]
    parts_df = split_df.groupBy("conversation", "cut").agg(roles.alias("roles"))
    matrices_df = parts_df.select(
        "conversation.conv_id",
        "cut.*",
        arrow_udf(compute_cost_matrices, "array<double>")("roles").alias("matrix"),
    )
    schema = "conv_id long, turn long, slice long, part int, entry string, exit string, runs_on boolean"
    states_df = matrices_df.groupBy("conv_id").applyInArrow(
        lambda table: _solve_boundary_states(table, costs), schema
    )
    return states_df.withColumn("cut", struct("turn", "slice"))


def _solve_boundary_states(parts: pa.Table, costs: RepairCosts) -> pa.Table:
    parts = parts.sort_by(
        [("turn", "ascending"), ("slice", "ascending")], null_placement="at_start"
    )
    matrices = (
        parts["matrix"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATES), len(STATES), 3)
    )
    remaining_costs = [
        [_complete_conversation(final_state, costs)[0] for final_state in STATES]
    ]
    for matrix in matrices[:0:-1]:
        remaining_costs.append((matrix[:, :, 0] + remaining_costs[-1]).min(axis=1))
    state = STATES.index(FIRST_STATE)
    entries = []
    merges = []
    for matrix, next_costs in zip(matrices, reversed(remaining_costs)):
        path_costs, path_ranks, starts_with_merge = matrix[state].T
        entries.append(STATES[state])
        state = min(zip(path_costs + next_costs, path_ranks, range(len(STATES))))[2]
        merges.append(bool(starts_with_merge[state]))
    boundaries = {
        "entry": entries,
        "exit": pa.array([*entries[1:], None], pa.string()),
        "runs_on": [*merges[1:], False],
    }
    keys = {name: parts[name] for name in ("conv_id", "turn", "slice")}
    return pa.table(
        {**keys, "part": pa.array(range(len(parts)), pa.int32()), **boundaries}
    )
