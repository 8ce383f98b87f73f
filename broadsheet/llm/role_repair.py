"""Minimum-cost repair of chat role sequences, using dynamic programming over a finite state machine."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

# The state is the role of the last message. A conversation must end with an assistant message.
ROLES = ("user", "assistant", "system", "tool")
USER, ASSISTANT, SYSTEM, TOOL, START = STATES = range(len(ROLES) + 1)
ALLOWED_TRANSITIONS = {
    START: (USER, SYSTEM),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
UNKNOWN_ROLE = len(ROLES)


@dataclass(frozen=True)
class RepairCosts:
    """Costs of merging a turn into the previous message, inserting an empty message and relabelling a turn.

    ``guess`` is the cost of assigning a role to a turn whose role is unknown.
    """

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 4.0
    guess: float = 1.0


def find_shortest_role_path(state: int, target_role: int) -> list[int] | None:
    """Return the shortest valid role sequence after ``state`` that ends in ``target_role``, or None if unreachable."""
    paths = [[role] for role in ALLOWED_TRANSITIONS[state]]
    for path in paths:
        if path[-1] == target_role:
            return path
        paths += [
            [*path, role] for role in ALLOWED_TRANSITIONS[path[-1]] if role not in path
        ]
    return None


def plan_turn_messages(
    state: int, target_role: int, costs: RepairCosts
) -> list[int] | None:
    """Return the roles a turn adds: any empty messages, then its own. Return an empty list if merging is cheapest."""
    messages = find_shortest_role_path(state, target_role)
    should_merge = state == target_role and (
        messages is None or costs.merge <= (len(messages) - 1) * costs.insert
    )
    return [] if should_merge else messages


def closing_messages(state: int) -> list[int]:
    """Return the roles of the empty messages needed to end a conversation from ``state``."""
    return [] if state == ASSISTANT else find_shortest_role_path(state, ASSISTANT)


def build_turn_cost_table(costs: RepairCosts) -> np.ndarray:
    """Build the repair cost table, indexed by a turn's original role, previous state and target role.

    A turn is never relabelled as a system or tool message.
    """
    table = np.full((UNKNOWN_ROLE + 1, len(STATES), len(STATES)), np.inf)
    for role, state, target_role in np.ndindex(
        UNKNOWN_ROLE + 1, len(STATES), len(ROLES)
    ):
        messages = plan_turn_messages(state, target_role, costs)
        if messages is not None and target_role in (role, USER, ASSISTANT):
            relabel_cost = (
                0
                if target_role == role
                else costs.guess if role == UNKNOWN_ROLE else costs.relabel
            )
            table[role, state, target_role] = relabel_cost + (
                (len(messages) - 1) * costs.insert if messages else costs.merge
            )
    return table


def build_closing_cost_table(costs: RepairCosts) -> np.ndarray:
    """Return the cost of inserting the :func:`closing_messages` for each state."""
    return np.array([len(closing_messages(state)) * costs.insert for state in STATES])


def min_plus_product(cost_matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the minimum path cost between each pair of states across ``cost_matrices``. The product is associative."""
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
    )


def viterbi_decode(
    cost_matrices: Sequence[np.ndarray],
    start_state: int,
    end_state: int | None,
    closing_costs: np.ndarray,
) -> list[int]:
    """Return the minimum-cost state path (Viterbi), including both endpoints. Ties go to the lower state.

    If ``end_state`` is None, the path ends in the state with the lowest cost after adding ``closing_costs``.
    """
    path_costs = np.where(np.arange(len(STATES)) == start_state, 0.0, np.inf)
    backpointers = []
    for matrix in cost_matrices:
        candidate_costs = path_costs[:, None] + matrix
        backpointers.append(candidate_costs.argmin(axis=0))
        path_costs = candidate_costs.min(axis=0)
    states = [
        int((path_costs + closing_costs).argmin()) if end_state is None else end_state
    ]
    for predecessors in reversed(backpointers):
        states.append(int(predecessors[states[-1]]))
    return states[::-1]
