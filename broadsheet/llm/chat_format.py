"""Render chat logs as training text after applying a minimum-cost repair to their role sequences."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.llm import role_repair as repair
from broadsheet.llm.columns import sanitize_utf8
from broadsheet.llm.skew import skew_join
from broadsheet.operators.sequence import with_global_row_number
from broadsheet.workspace import materialize

TURNS_PER_CHUNK = 256

# Alternative role names found in chat logs, mapped to their canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "function": "tool",
}

_CHUNKS_PER_BATCH = 256
_COUNT_COLUMNS = ("n_turns", "n_merged", "n_relabelled", "n_inserted")
_RENDERED_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "text": pa.string(),
        "roles": pa.list_(pa.string()),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
        "cost": pa.float64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters (ChatML by default) and the separator between merged turns."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    joint: str = "\n\n"

    def defused(self, text: str) -> str:
        """Escape delimiters in ``text`` by inserting a space, so a turn cannot inject another message."""
        for delimiter in (self.start, self.end):
            text = text.replace(delimiter, f"{delimiter[0]} {delimiter[1:]}")
        return text


def format_conversations(
    turns_df: DataFrame,
    costs: repair.RepairCosts = repair.RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_CHUNK,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Return each conversation's id, rendered ``text``, message ``roles``, repair counts and repair ``cost``.

    A valid conversation may start with a system message. User and assistant messages then alternate, a tool
    message may appear between two assistant messages, and the last message is from the assistant. Invalid
    sequences are repaired by merging turns, relabelling them or inserting empty messages; no text is dropped.
    ``assistant_spans`` holds the code point ranges of assistant content, for use as a loss mask.

    A conversation longer than ``part_turns`` turns is returned as one row per chunk, numbered by ``part`` from 0;
    concatenate their texts in that order. No task loads the whole conversation, but the repair is globally optimal.

    Turns are sorted by turn number, nulls first, with ties broken by role and text. Duplicate rows are removed.
    Null text is treated as empty, null or unknown roles are inferred, and null ids form one conversation. Other
    columns are ignored, and empty input returns no rows.
    """
    if part_turns < 2:
        raise ValueError("a part must hold at least two turns")
    normalized_df = turns_df.select(
        F.struct(F.col(id_column).alias("id")).alias("conversation"),
        F.col(order_column).alias("order"),
        _encode_role(F.col(role_column)).alias("role"),
        sanitize_utf8(text_column).alias("text"),
    )
    long_ids_df = materialize(
        normalized_df.groupBy("conversation").count().where(F.col("count") > part_turns)
    )
    short_df, long_df = (
        skew_join(normalized_df, long_ids_df, ["conversation"], how)
        for how in ("left_anti", "left_semi")
    )
    chunks_df = _collect_turns(short_df.withColumn("part", F.lit(0).cast("long")))
    chunks_df = chunks_df.withColumns(
        {"first": F.lit(repair.START), "last": F.lit(None).cast("int")}
    )
    if not long_ids_df.isEmpty():
        chunks_df = chunks_df.unionByName(
            _chunk_long_conversations(long_df, costs, part_turns)
        )
    turn_costs = repair.build_turn_cost_table(costs)
    closing_costs = repair.build_closing_cost_table(costs)

    def render_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            sub_batch
            for batch in batches
            for sub_batch in pa.table(batch).to_batches(_CHUNKS_PER_BATCH)
        ):
            rendered = [
                _render_chunk(chunk, costs, turn_costs, closing_costs, template)
                for chunk in batch.to_pylist()
            ]
            ids = batch["conversation"].field(0)
            yield pa.RecordBatch.from_pylist(rendered, _RENDERED_SCHEMA).add_column(
                0, id_column, ids
            )

    id_schema = StructType().add(id_column, turns_df.schema[id_column].dataType)
    return chunks_df.mapInArrow(
        render_batches, StructType([*id_schema, *from_arrow_schema(_RENDERED_SCHEMA)])
    )


def _encode_role(role: Column) -> Column:
    canonical_roles = dict(zip(repair.ROLES, repair.ROLES)) | ROLE_ALIASES
    role_ids = F.map_from_arrays(
        F.lit(list(canonical_roles)),
        F.lit([repair.ROLES.index(name) for name in canonical_roles.values()]),
    )
    return F.coalesce(
        F.try_element_at(role_ids, F.lower(F.trim(role))), F.lit(repair.UNKNOWN_ROLE)
    )


def _collect_turns(turns_df: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct("order", "role", "text")))
    return turns_df.groupBy("conversation", "part").agg(
        sorted_turns["role"].alias("roles"), sorted_turns["text"].alias("texts")
    )


def _chunk_long_conversations(
    turns_df: DataFrame, costs: repair.RepairCosts, part_turns: int
) -> DataFrame:
    """Split long conversations into chunks, each with its ``first`` and ``last`` state in the globally optimal repair."""
    numbered_df = with_global_row_number(turns_df.distinct(), turns_df.columns)
    offsets_df = numbered_df.groupBy("conversation").agg(
        F.min("position").alias("start"), F.count("*").alias("count")
    )
    indexed_df = skew_join(numbered_df, materialize(offsets_df), ["conversation"])
    indexed_df = indexed_df.withColumn(
        "part", F.expr(f"(position - start) div {part_turns}")
    )
    chunks_df = materialize(_collect_turns(indexed_df))
    turn_costs = repair.build_turn_cost_table(costs)

    def compute_chunk_costs(roles: pa.Array) -> pa.Array:
        return pa.array(
            [
                repair.min_plus_product(turn_costs[chunk]).ravel()
                for chunk in roles.to_pylist()
            ],
            pa.list_(pa.float64()),
        )

    chunk_costs_df = chunks_df.select(
        "conversation",
        "part",
        F.arrow_udf(compute_chunk_costs, "array<double>")("roles").alias("costs"),
    )
    return chunks_df.join(
        _compute_boundary_states(
            chunk_costs_df, repair.build_closing_cost_table(costs), part_turns
        ),
        ["conversation", "part"],
    )


def _compute_boundary_states(
    chunk_costs_df: DataFrame, closing_costs: np.ndarray, fan_in: int
) -> DataFrame:
    """Compute the ``first`` and ``last`` state of each ``part`` from its state transition ``costs``.

    A tree reduction combines groups of ``fan_in`` chunks until each conversation has a single group; the states
    are then propagated back down the same tree. ``last`` is null at the end of a conversation.
    """

    def to_cost_matrices(group: list[list[float]]) -> np.ndarray:
        return np.reshape(group, (-1, len(closing_costs), len(closing_costs)))

    def compute_group_costs(groups: pa.Array) -> pa.Array:
        return pa.array(
            [
                repair.min_plus_product(to_cost_matrices(group.as_py())).ravel()
                for group in groups
            ],
            pa.list_(pa.float64()),
        )

    def decode_group_states(
        groups: pa.Array, first_states: pa.Array, last_states: pa.Array
    ) -> pa.Array:
        states = [
            [
                *repair.viterbi_decode(
                    to_cost_matrices(group.as_py()), first, last, closing_costs
                )[:-1],
                last,
            ]
            for group, first, last in zip(
                groups, first_states.to_pylist(), last_states.to_pylist()
            )
        ]
        return pa.array(states, pa.list_(pa.int32()))

    child_costs = F.sort_array(F.collect_list(F.struct("part", "costs")))[
        "costs"
    ].alias("run")
    groups_df = materialize(
        chunk_costs_df.groupBy(
            "conversation", F.expr(f"part div {fan_in}").alias("parent")
        ).agg(child_costs)
    )
    groups_df = groups_df.withColumnRenamed("parent", "part")
    if groups_df.where("part > 0").isEmpty():
        groups_df = groups_df.withColumns(
            {"first": F.lit(repair.START), "last": F.lit(None).cast("int")}
        )
    else:
        group_costs_df = groups_df.withColumn(
            "costs", F.arrow_udf(compute_group_costs, "array<double>")("run")
        )
        groups_df = groups_df.join(
            _compute_boundary_states(group_costs_df, closing_costs, fan_in),
            ["conversation", "part"],
        )
    decoded_df = groups_df.withColumn(
        "states", F.arrow_udf(decode_group_states, "array<int>")("run", "first", "last")
    )
    return decoded_df.withColumn(
        "child", F.explode(F.expr("sequence(0, size(states) - 2)"))
    ).selectExpr(
        "conversation",
        f"part * {fan_in} + child AS part",
        "states[child] AS first",
        "states[child + 1] AS last",
    )


def _render_chunk(
    chunk: Mapping,
    costs: repair.RepairCosts,
    turn_costs: np.ndarray,
    closing_costs: np.ndarray,
    template: ChatTemplate,
) -> dict:
    """Repair and render one chunk. A message stays open until the next one starts, so it can span chunks."""
    input_roles = chunk["roles"]
    states = repair.viterbi_decode(
        turn_costs[input_roles], chunk["first"], chunk["last"], closing_costs
    )
    text, roles, assistant_spans = "", [], []

    def open_messages(state: int, message_roles: list[int]) -> str:
        roles.extend(repair.ROLES[role] for role in message_roles)
        headers = "".join(
            f"{template.end}\n{template.start}{repair.ROLES[role]}\n"
            for role in message_roles
        )
        return (
            headers.removeprefix(f"{template.end}\n")
            if state == repair.START
            else headers
        )

    for state, label, content in zip(
        states, states[1:], map(template.defused, chunk["texts"])
    ):
        text += (
            open_messages(state, repair.plan_turn_messages(state, label, costs))
            or template.joint * bool(content)
        ) + content
        if label == repair.ASSISTANT and content:
            assistant_spans.append((len(text) - len(content), len(text)))
    cost = turn_costs[input_roles, states[:-1], states[1:]].sum()
    if chunk["last"] is None:
        text += f"{open_messages(states[-1], repair.closing_messages(states[-1]))}{template.end}\n"
        cost += closing_costs[states[-1]]
    num_merged = sum(state == label for state, label in zip(states, states[1:]))
    num_relabelled = sum(role != label for role, label in zip(input_roles, states[1:]))
    counts = dict(
        zip(
            _COUNT_COLUMNS,
            (
                len(input_roles),
                num_merged,
                num_relabelled,
                len(roles) + num_merged - len(input_roles),
            ),
        )
    )
    return {
        "part": chunk["part"],
        "text": text,
        "roles": roles,
        "assistant_spans": assistant_spans,
        **counts,
        "cost": cost,
    }
