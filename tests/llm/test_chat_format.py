"""Test role repair against a brute-force search of all labellings, using synthetic conversations."""

import random
import re
from itertools import groupby, pairwise, product

from pricewright.llm import queries
from pricewright.llm.chat_format import RepairCosts, format_chats
from pricewright.operators.frames import create_local_dataframe
from pricewright.sources.tables import read_table
from tests.llm.corpora import collect_by_id

ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
MESSAGE_PATTERN = re.compile(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def make_turns_df(spark, rows):
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, chain STRING, count STRING"
    return create_local_dataframe(spark, [(*row, "x", "x") for row in rows], schema)


def make_conversations_df(spark, role_sequences):
    rows = [
        (conv_id, 3 * turn, ROLE_NAMES[role_code], f"t{turn}")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role_code in enumerate(roles)
    ]
    return make_turns_df(spark, random.Random(0).sample(rows, len(rows)))


def brute_force_min_cost(roles, costs):
    transitions = {"^s", "^u", "su", "ua", "au", "at", "ta", "a$"}

    def min_transition_cost(left, right):
        insertions = (seq for n in range(4) for seq in product("suat", repeat=n))
        valid = (
            seq
            for seq in insertions
            if all(a + b in transitions for a, b in pairwise([left, *seq, right]))
        )
        return min(
            [
                *(costs.insert * len(seq) for seq in valid),
                costs.merge if left == right else 1e9,
            ]
        )

    transition_costs = {
        pair: min_transition_cost(*pair) for pair in product("^suat", "suat$")
    }
    return min(
        sum(transition_costs[pair] for pair in pairwise(["^", *labels, "$"]))
        + sum(
            costs.label_unknown if old_role == "?" else costs.relabel
            for old_role, new_role in zip(roles, labels)
            if old_role != new_role
        )
        for labels in product(*({"u", "a", role_code} - {"?"} for role_code in roles))
    )


def test_repairs_are_valid_and_minimum_cost_with_and_without_splitting(spark):
    rng = random.Random(1)
    costs = RepairCosts(merge=1.5, insert=2.0, relabel=2.25)
    role_sequences = [
        "".join(rng.choices("suuaat?", k=rng.randint(1, 8))) for _ in range(60)
    ]
    turns_df = make_conversations_df(spark, role_sequences)
    for part_turns in (1024, 2):
        rows = sorted(format_chats(turns_df, costs, part_turns=part_turns).collect())
        assert max(row.n_turns for row in rows) <= part_turns
        grouped = [list(parts) for _, parts in groupby(rows, lambda row: row.conv_id)]
        for roles, parts in zip(role_sequences, grouped, strict=True):
            rendered = "".join(part.rendered for part in parts)
            assert sum(part.cost for part in parts) == brute_force_min_cost(
                roles, costs
            )
            assert VALID_ROLE_PATTERN.fullmatch(
                MESSAGE_PATTERN.sub(lambda match: match[1][0], rendered)
            )
            assert re.findall(r"t\d", rendered) == [
                f"t{turn}" for turn in range(len(roles))
            ]


def test_merge_relabel_and_insert_repairs(spark):
    turns_df = make_conversations_df(spark, ["sua", "uua", "au", "u?ua", "uasa"])
    actual = sorted(format_chats(turns_df).collect())
    assert [[f"{m.role[0]}:{m.content}" for m in row.messages] for row in actual] == [
        ["s:t0", "u:t1", "a:t2"],
        ["u:t0\n\nt1", "a:t2"],
        ["u:", "a:t0", "u:t1", "a:"],
        ["u:t0", "a:t1", "u:t2", "a:t3"],
        ["u:t0", "a:t1", "u:t2", "a:t3"],
    ]
    repair_counts = [(row.n_merged, row.n_relabelled, row.n_inserted) for row in actual]
    assert repair_counts == [(0, 0, 0), (1, 0, 0), (0, 0, 2), (0, 1, 0), (0, 1, 0)]


def test_handles_nulls_tied_turns_and_duplicate_rows(spark):
    long_text = "word " * 200_000
    rows = [
        (None, 0, " Human", long_text),
        (None, None, "robot", None),
        (None, 0, " Human", long_text),
    ]
    rows += [(1, 5, "assistant", "answer"), (1, 5, "user", "question")]
    actual = collect_by_id(format_chats(make_turns_df(spark, rows)), "conv_id")
    assert actual[None].messages == [("user", long_text), ("assistant", "")]
    assert actual[1].messages == [("user", "question"), ("assistant", "answer")]


def test_splits_large_conversation_with_null_turn_numbers(spark, tight_limits):
    rows = [(7, None, "user", f"t{i}") for i in range(500)]
    parts = sorted(format_chats(make_turns_df(spark, rows), part_turns=50).collect())
    assert [(part.part, part.n_turns) for part in parts] == [(i, 50) for i in range(10)]
    (_, user_text), (_, assistant_text) = MESSAGE_PATTERN.findall(
        "".join(part.rendered for part in parts)
    )
    assert (
        sorted(user_text.split()) == sorted(row[3] for row in rows)
        and assistant_text == ""
    )


def test_empty_input(spark):
    assert format_chats(make_turns_df(spark, [])).collect() == []


def test_chat_query(spark, typical_dir):
    actual = collect_by_id(queries.formatted_chats(spark, typical_dir), "conv_id")
    for turn in read_table(spark, typical_dir, "conversations").collect():
        assert turn.text in actual[turn.conv_id].rendered
    for row in actual.values():
        assert MESSAGE_PATTERN.findall(row.rendered) == row.messages
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(message.role[0] for message in row.messages)
        )
