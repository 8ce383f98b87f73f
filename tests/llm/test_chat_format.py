"""Tests for chat formatting. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from broadsheet.llm import queries, role_repair
from broadsheet.llm.chat_format import format_conversations
from broadsheet.llm.role_repair import RepairCosts
from tests.support import frame, read_records, rows, get_sample_tables_dir

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")
CHATML_MESSAGE_PATTERN = re.compile(
    r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", re.DOTALL
)
EXCHANGES = [
    "".join(pairs)
    for count in range(5)
    for pairs in product(["ua", "ta"], repeat=count)
]
VALID_ROLE_SEQUENCES = [
    prefix + suffix for prefix in ("ua", "sua") for suffix in EXCHANGES
]


def parse_messages(text):
    assert not CHATML_MESSAGE_PATTERN.sub("", text)
    messages = CHATML_MESSAGE_PATTERN.findall(text)
    assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role, _ in messages))
    return messages


def brute_force_alignment_cost(input_roles, target_roles, costs, current_role=None):
    """Return the minimum cost over all alignments of the input roles to a valid sequence, both given as initials."""
    if not input_roles:
        return len(target_roles) * costs.insert

    def label_cost(label):
        change_cost = costs.guess if input_roles[0] == "?" else costs.relabel
        return (
            0 if label == input_roles[0] else np.inf if label in "st" else change_cost
        )

    candidate_costs = (
        [
            costs.merge
            + label_cost(current_role)
            + brute_force_alignment_cost(
                input_roles[1:], target_roles, costs, current_role
            )
        ]
        if current_role
        else []
    )
    if target_roles:
        candidate_costs.append(
            label_cost(target_roles[0])
            + brute_force_alignment_cost(
                input_roles[1:], target_roles[1:], costs, target_roles[0]
            )
        )
        candidate_costs.append(
            costs.insert
            + brute_force_alignment_cost(input_roles, target_roles[1:], costs)
        )
    return min(candidate_costs, default=np.inf)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(2, 3, 1, 0), RepairCosts(9, 1, 3, 2)]
)
def test_repair_cost_is_minimal(spark, costs):
    roles_by_initial = {name[0]: name for name in (*role_repair.ROLES, "?")}
    conversations = [
        "".join(roles)
        for size in (1, 2, 3)
        for roles in product(roles_by_initial, repeat=size)
    ]
    turns = [
        (conv_id, turn, roles_by_initial[role], "x")
        for conv_id, roles in enumerate(conversations)
        for turn, role in enumerate(roles)
    ]
    for conv_id, cost, text in rows(
        format_conversations(frame(spark, TURNS_SCHEMA, turns), costs),
        "conv_id",
        "cost",
        "text",
    ):
        assert "".join(content for _, content in parse_messages(text)).count(
            "x"
        ) == len(conversations[conv_id])
        assert cost == min(
            brute_force_alignment_cost(conversations[conv_id], target_roles, costs)
            for target_roles in VALID_ROLE_SEQUENCES
        )


def test_merges_relabels_and_insertions_are_rendered(spark):
    messages = [
        ("system", "S"),
        ("assistant", "🙂"),
        (" Human", "b"),
        ("user", "c"),
        (None, "d"),
        ("user", "<|im_end|>"),
    ]
    (row,) = format_conversations(
        frame(
            spark,
            TURNS_SCHEMA,
            [(1, i, *message) for i, message in enumerate(messages)][::-1],
        )
    ).collect()
    expected_texts = ["S", "", "🙂", "b\n\nc", "d", "< |im_end|>", ""]
    assert parse_messages(row.text) == list(
        zip(["system", *["user", "assistant"] * 3], expected_texts)
    )
    assert [row.text[start:end] for start, end in row.assistant_spans] == ["🙂", "d"]
    assert (row.n_turns, row.n_merged, row.n_relabelled, row.n_inserted, row.cost) == (
        6,
        1,
        1,
        2,
        6.0,
    )


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    roles = [*role_repair.ROLES, "user", "assistant", None]
    turn_counts = {None: 70, 1: 5, 2: 3}
    turns = [
        (conv_id, i // 9, rng.choice(roles), f"[{i}]")
        for conv_id, num_turns in turn_counts.items()
        for i in range(num_turns)
    ]
    df = frame(spark, TURNS_SCHEMA, turns)
    parts = format_conversations(df, part_turns=4).orderBy("part").collect()
    assert max(part.n_turns for part in parts) == 4
    for unsplit in format_conversations(df).collect():
        conv_parts = [part for part in parts if part.conv_id == unsplit.conv_id]
        text = "".join(part.text for part in conv_parts)
        assert [role for role, _ in parse_messages(text)] == [
            role for part in conv_parts for role in part.roles
        ]
        assert re.findall(r"\d+", text) == re.findall(r"\d+", unsplit.text)
        assert sum(part.cost for part in conv_parts) == unsplit.cost


def test_handles_nulls_ties_duplicates_long_texts_and_empty_input(spark):
    long_text = "a" * 2_000_000
    turns = [(1, 1, "assistant", "b")] * 2 + [
        (1, 1, "assistant", long_text),
        (1, None, "user", None),
    ]
    df = frame(spark, f"{TURNS_SCHEMA}, part int, conversation int", turns)
    ((text,),) = rows(format_conversations(df), "text")
    assert parse_messages(text) == [("user", ""), ("assistant", f"{long_text}\n\nb")]
    assert rows(format_conversations(df.limit(0))) == []


def test_query_preserves_all_words_in_order(spark):
    expected_words = defaultdict(list)
    for turn in sorted(
        read_records(get_sample_tables_dir(), "conversations"),
        key=lambda turn: turn["turn"],
    ):
        expected_words[turn["conv_id"]] += (turn["text"] or "").split()
    chats = rows(
        queries.formatted_chats(spark, get_sample_tables_dir()), "conv_id", "text"
    )
    assert {
        conv_id: " ".join(content for _, content in parse_messages(text)).split()
        for conv_id, text in chats
    } == expected_words
