"""Deterministic weighted finite-state transducers with one input and one output symbol per arc.

Weights are positive factors, multiplied along a path.
"""

from collections.abc import Callable, Hashable, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class Transducer(NamedTuple):
    """A start state and a transition function: (state, input) -> (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, str], tuple[Hashable, str, float]]


class TransitionTable(NamedTuple):
    """A transducer's arcs as arrays indexed by state and input symbol. The start state is 0."""

    next_state: np.ndarray
    written: np.ndarray
    weight: np.ndarray

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and weight for each of the integer-encoded ``symbols``."""
        transitions = self.next_state.tolist()
        path = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        states = np.fromiter(path, np.intp, len(symbols))
        return self.written[states, symbols], self.weight[states, symbols]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` to ``second``. States are pairs."""

    def arc(state: tuple, symbol: str) -> tuple[tuple, str, float]:
        first_state, intermediate, first_weight = first.arc(state[0], symbol)
        second_state, output, second_weight = second.arc(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), arc)


def build_transition_table(
    transducer: Transducer, alphabet: Sequence[str]
) -> TransitionTable:
    """Tabulate the arcs of all reachable states, encoding symbols as indices into ``alphabet``."""
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    arcs = []
    for state in states:
        for symbol in alphabet:
            next_state, output, weight = transducer.arc(state, symbol)
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
            arcs.append((state_ids[next_state], alphabet.index(output), weight))
    return TransitionTable(
        *(np.reshape(column, (len(states), -1)) for column in zip(*arcs))
    )
