"""Repair conversations into valid role sequences at minimum cost and render them as training text.

Valid sequences are defined by a small state machine whose state is the previous role. Dynamic
programming assigns a role to each turn. Consecutive turns with the same role are merged, and empty
messages are inserted where the state machine requires them. No text is ever dropped.

A conversation too long for one task is split into parts. Each part yields its cost between any two
states, and a max-plus scan over those costs finds the optimal repair of the whole conversation.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pricewright.functions.text import ascii_lower
from pricewright.llm.batches import sanitize_utf8
from pricewright.llm.max_plus import MOVES_TYPE, MOVES_ARROW_TYPE, Move, find_best_path
from pricewright.operators.lookup import lookup_join
from pricewright.operators.running_totals import running_totals
from pricewright.sources.workspace import checkpointed

ROLES = ("system", "user", "assistant", "tool")
SYSTEM, USER, ASSISTANT, TOOL, UNKNOWN, START = range(6)

# Valid next roles for each state. A conversation must end with the assistant.
ALLOWED_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}

# Alternative role names used by chat datasets.
ROLE_ALIASES = {"human": USER, "bot": ASSISTANT, "model": ASSISTANT, "function": TOOL}

_REPAIRED_SCHEMA = (
    "messages ARRAY<STRUCT<role: STRING, content: STRING>>, rendered STRING, n_turns INT, "
    "n_merged INT, n_relabelled INT, n_inserted INT, cost DOUBLE"
)


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation. The defaults relabel a turn only when that is much cheaper."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.5
    label_unknown: float = 0.5


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joiner: str = "\n\n"


def format_chats(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations from the columns `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, the repaired `messages`, their `rendered` text, the counts `n_turns`,
    `n_merged`, `n_relabelled` and `n_inserted`, and the `cost`. There is one row per part of up to
    `part_turns` turns; concatenating the rendered parts in order gives the whole conversation.

    Turns are sorted by number (nulls last), then by role, then by a hash of the text. Identical
    rows are deduplicated. Null text is treated as empty, a null or unknown role becomes user or
    assistant, and rows with a null `conv_id` form one conversation. Text is rendered unescaped.
    """
    repairer = _ChatRepairer(costs, template)
    result_type = StructType.fromDDL(_REPAIRED_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def score_transitions(parts: pa.Array) -> pa.Array:
        return pa.array(
            [repairer.transfer(**part.as_py()) for part in parts], MOVES_ARROW_TYPE
        )

    def repair_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for parts in batches:
            for start in range(0, len(parts), 256):
                chunk = parts[start : start + 256].to_pylist()
                yield pa.array([repairer.repair(**part) for part in chunk], arrow_type)

    unsplit, split = _parts(turns, part_turns)
    part_metadata = expr(
        "struct(turns.role AS roles, position = 0 AS is_first, is_last)"
    )
    moves = arrow_udf(score_transitions, MOVES_TYPE)(part_metadata).alias("moves")
    parts = split.join(
        find_best_path(split.select("chain", "position", moves)), ["chain", "position"]
    )
    parts = parts.unionByName(
        unsplit.withColumns({"source": lit(START), "target": lit(None)})
    )
    repaired = arrow_udf(repair_parts, result_type)(
        struct("turns", "source", "target", "is_last")
    )
    return parts.select(
        "chain.conv_id", col("position").alias("part"), repaired.alias("repaired")
    ).select("conv_id", "part", "repaired.*")


def _parts(turns: DataFrame, part_turns: int) -> tuple[DataFrame, DataFrame]:
    """Return short conversations unsplit, and long conversations split into parts.

    Both DataFrames have the columns `chain`, `position`, `turns` and `is_last`.
    """
    role_ids = {**{name: role_id for role_id, name in enumerate(ROLES)}, **ROLE_ALIASES}
    role_map = map_from_arrays(lit(list(role_ids)), lit(list(role_ids.values())))
    role = coalesce(role_map[ascii_lower(trim("role"))], lit(UNKNOWN)).alias("role")
    text = sanitize_utf8("text").alias("text")
    rows = turns.select(
        struct("conv_id").alias("chain"),
        struct(isnull("turn"), "turn", role, xxhash64(text)).alias("place"),
        struct(role, text).alias("said"),
    )
    long_conversations = rows.groupBy("chain").count().where(col("count") > part_turns)
    rows = lookup_join(rows, long_conversations, ["chain"])
    sorted_turns = sort_array(collect_set(struct("place", "said")))["said"].alias(
        "turns"
    )

    unsplit = rows.where("count IS NULL").groupBy("chain").agg(sorted_turns)
    deduplicated = rows.where("count IS NOT NULL").dropDuplicates(["chain", "place"])
    numbered = running_totals(
        deduplicated.withColumn("n", lit(1)), ["chain"], "place", ["n"]
    )
    split = numbered.groupBy(
        "chain", expr(f"n_before DIV {part_turns}").alias("position")
    ).agg(sorted_turns, expr("bool_or(n_before = n_total - 1)").alias("is_last"))
    return unsplit.withColumns(
        {"position": lit(0), "is_last": lit(True)}
    ), checkpointed(split)


@dataclass(frozen=True)
class _ChatRepairer:
    """Scores, repairs and renders individual conversation parts on an executor."""

    costs: RepairCosts
    template: ChatTemplate

    def transfer(self, roles: list[int], is_first: bool, is_last: bool) -> list[Move]:
        """Return a part's score (negated minimum cost) for each source and target state."""
        return [
            (-cost, [source, target])
            for source in ([START] if is_first else range(len(ROLES)))
            for target, (cost, _) in self._cheapest(roles, source, is_last).items()
        ]

    def repair(
        self, turns: list[dict], source: int, target: int | None, is_last: bool
    ) -> dict:
        """Repair a part from state `source` to `target`, or to the lowest-cost state if None."""
        paths = self._cheapest([turn["role"] for turn in turns], source, is_last)
        cost, labels = min(paths.values()) if target is None else paths[target]
        repaired_turns, counts, state = [], Counter(), source
        for turn, label in zip(turns, labels):
            fillers = self._bridges[state, label][1]
            repaired_turns += [
                *((filler, "") for filler in fillers),
                (label, turn["text"]),
            ]
            counts.update(
                merged=state == label and not fillers, relabelled=label != turn["role"]
            )
            state = label
        if is_last:
            repaired_turns += [(filler, "") for filler in self._ending(state)]
        messages, rendered = self._render(repaired_turns, source, is_last)
        return {
            "messages": messages,
            "rendered": rendered,
            "n_turns": len(turns),
            "n_merged": int(counts["merged"]),
            "n_relabelled": int(counts["relabelled"]),
            "n_inserted": len(repaired_turns) - len(turns),
            "cost": cost,
        }

    def _cheapest(
        self, roles: Sequence[int], source: int, is_last: bool
    ) -> dict[int, tuple[float, tuple[int, ...]]]:
        """Return the minimum cost and its role assignment for each reachable end state."""
        best_paths = {source: (0.0, ())}
        for role in roles:
            penalty = (
                self.costs.label_unknown if role == UNKNOWN else self.costs.relabel
            )
            # Never relabel a turn as a system prompt or a tool result.
            label_costs = {USER: penalty, ASSISTANT: penalty} | (
                {} if role == UNKNOWN else {role: 0.0}
            )
            best_paths = {
                label: min(
                    (
                        cost + self._bridges[state, label][0] + label_cost,
                        (*labels, label),
                    )
                    for state, (cost, labels) in best_paths.items()
                )
                for label, label_cost in label_costs.items()
            }
        end_insert_cost = self.costs.insert if is_last else 0.0
        return {
            state: (cost + end_insert_cost * len(self._ending(state)), labels)
            for state, (cost, labels) in best_paths.items()
            if cost < math.inf
        }

    @cached_property
    def _bridges(self) -> dict[tuple[int, int], tuple[float, tuple[int, ...]]]:
        """Map (state, next role) to the minimum cost and the roles of empty messages to insert."""
        transitions = {}
        for state in ALLOWED_TRANSITIONS:
            paths = [(role,) for role in ALLOWED_TRANSITIONS[state]]
            for *fillers, role in paths:
                if (state, role) not in transitions:
                    transitions[state, role] = (
                        self.costs.insert * len(fillers),
                        tuple(fillers),
                    )
                    paths += [
                        (*fillers, role, next_role)
                        for next_role in ALLOWED_TRANSITIONS[role]
                    ]
            if state != START:
                merge = (self.costs.merge, ())
                transitions[state, state] = min(
                    transitions.get((state, state), merge), merge
                )
        return (
            dict.fromkeys(product(ALLOWED_TRANSITIONS, repeat=2), (math.inf, ()))
            | transitions
        )

    def _ending(self, state: int) -> tuple[int, ...]:
        """Return the roles of the empty messages needed to end the conversation from `state`."""
        return (
            ()
            if state == ASSISTANT
            else (*self._bridges[state, ASSISTANT][1], ASSISTANT)
        )

    def _render(
        self, turns: list[tuple[int, str]], state: int, is_last: bool
    ) -> tuple[list[tuple[str, str]], str]:
        """Return a part's messages and text, leaving the last message open unless `is_last`."""
        template = self.template
        messages = []
        fragments = []
        for role, text in turns:
            if role == state:
                fragments += [template.joiner, text]
            else:
                closing = "" if state == START else template.closing
                fragments += [closing, template.opening.format(role=ROLES[role]), text]
            if role != state or not messages:
                messages.append((ROLES[role], []))
            messages[-1][1].append(text)
            state = role
        if is_last:
            fragments.append(template.closing)
        return [
            (role, template.joiner.join(texts)) for role, texts in messages
        ], "".join(fragments)
