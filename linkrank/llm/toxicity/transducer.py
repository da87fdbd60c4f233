"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence

# (output symbol, weight, next state)
Arc = tuple[str, float, Hashable]


class Transducer:
    """A transition table built from ``arc_fn(state, symbol)`` for all states reachable from ``start``."""

    def __init__(
        self,
        alphabet: Sequence[str],
        start: Hashable,
        arc_fn: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ):
        self.alphabet, self.start = alphabet, start
        self.arcs: dict[Hashable, dict[str, list[Arc]]] = {}
        stack = [start]
        while stack:
            if (state := stack.pop()) not in self.arcs:
                self.arcs[state] = {
                    symbol: list(arc_fn(state, symbol)) for symbol in alphabet
                }
                stack += [
                    next_state
                    for arcs in self.arcs[state].values()
                    for _, _, next_state in arcs
                ]
        self.finals = set(filter(is_final, self.arcs))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other``. Its states are integer ids of state pairs."""
        pairs = [(first, second) for first in self.arcs for second in other.arcs]
        state_ids = {pair: state_id for state_id, pair in enumerate(pairs)}

        def composed_arcs(state: int, symbol: str) -> Iterable[Arc]:
            first, second = pairs[state]
            for intermediate, first_weight, first_next in self.arcs[first][symbol]:
                for output, second_weight, second_next in other.arcs[second][
                    intermediate
                ]:
                    yield output, first_weight * second_weight, state_ids[
                        first_next, second_next
                    ]

        def is_final(state: int) -> bool:
            return pairs[state][0] in self.finals and pairs[state][1] in other.finals

        return Transducer(
            self.alphabet, state_ids[self.start, other.start], composed_arcs, is_final
        )

    def total_weight(self, tokens: Iterable[tuple[str, float]]) -> float:
        """Sum the weights of all accepting paths. A token's weight applies only on paths that rewrite its symbol."""
        state_weights = {self.start: 1.0}
        for symbol, token_weight in tokens:
            next_weights = defaultdict(float)
            for state, path_weight in state_weights.items():
                for output, weight, next_state in self.arcs[state][symbol]:
                    next_weights[next_state] += (
                        path_weight
                        * weight
                        * (1.0 if output == symbol else token_weight)
                    )
            state_weights = next_weights
        return sum(
            weight for state, weight in state_weights.items() if state in self.finals
        )
