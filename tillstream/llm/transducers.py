"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass

State = Hashable

# (output symbol, next state, weight)
Arc = tuple[str, State, float]


@dataclass(frozen=True)
class Transducer:
    """``arcs(state, symbol)`` lists transitions; ``final(state)`` is 0 for non-accepting states."""

    start: State
    arcs: Callable[[State, str], Iterable[Arc]]
    final: Callable[[State], float] = lambda state: 1.0

    def __or__(self, other: "Transducer") -> "Transducer":
        """Return the union, which contains every path of either transducer."""
        operands = (self, other)
        starts = ((0, self.start), (1, other.start))

        def arcs(states: tuple, symbol: str) -> Iterable[Arc]:
            for index, state in states:
                for output, target, weight in operands[index].arcs(state, symbol):
                    yield output, ((index, target),), weight

        return Transducer(
            starts, arcs, lambda states: sum(operands[i].final(s) for i, s in states)
        )

    def __matmul__(self, other: "Transducer") -> "Transducer":
        """Return the composition, which feeds this transducer's output into ``other``."""

        def arcs(state: tuple, symbol: str) -> Iterable[Arc]:
            for intermediate, left_target, left_weight in self.arcs(state[0], symbol):
                for output, right_target, right_weight in other.arcs(
                    state[1], intermediate
                ):
                    yield output, (
                        left_target,
                        right_target,
                    ), left_weight * right_weight

        start = (self.start, other.start)
        return Transducer(
            start, arcs, lambda state: self.final(state[0]) * other.final(state[1])
        )

    def compile(self, alphabet: Sequence[str]) -> "Table":
        """Assign ids to the reachable states and build their transition table."""
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []

        def get_or_assign_id(state: State) -> int:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return state_ids[state]

        def compile_arcs(state: State, symbol: str) -> list[Arc]:
            return [
                (out, get_or_assign_id(dst), weight)
                for out, dst, weight in self.arcs(state, symbol)
            ]

        for state in states:
            rows.append({symbol: compile_arcs(state, symbol) for symbol in alphabet})
        return Table(rows, [float(self.final(state)) for state in states])


@dataclass(frozen=True)
class Table:
    """The transition table of a compiled transducer. The start state is 0."""

    arcs: Sequence[dict[str, list[Arc]]]
    finals: Sequence[float]

    def marks(self, symbols: Sequence[str], mark: str) -> dict[int, float]:
        """Return the total weight of the accepting paths that emit ``mark`` at each position.

        Uses the forward-backward algorithm, so runtime is linear regardless of the number of marks.
        """
        forward = [{0: 1.0}]
        for symbol in symbols:
            next_forward = defaultdict(float)
            for state, weight in forward[-1].items():
                for _, target, arc_weight in self.arcs[state][symbol]:
                    next_forward[target] += weight * arc_weight
            forward.append(next_forward)

        backward = {state: self.finals[state] for state in forward.pop()}
        mark_weights = defaultdict(float)
        for position in reversed(range(len(symbols))):
            next_backward = backward
            backward = defaultdict(float)
            for state, weight in forward.pop().items():
                for output, target, arc_weight in self.arcs[state][symbols[position]]:
                    backward[state] += arc_weight * next_backward[target]
                    if output == mark and next_backward[target]:
                        mark_weights[position] += (
                            weight * arc_weight * next_backward[target]
                        )
        return dict(mark_weights)
