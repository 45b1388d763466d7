"""Deterministic weighted transducers that emit one output symbol per input symbol. Weights combine by multiplication."""

from collections.abc import Callable, Hashable
from typing import NamedTuple

Arc = tuple[Hashable, int, float]


class Transducer(NamedTuple):
    """A start state and a transition function. ``step(state, symbol)`` returns the next state, output symbol and weight."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]


def compose(*transducers: Transducer) -> Transducer:
    """Compose ``transducers`` in order, feeding the output of each into the next."""

    def step(states: tuple, symbol: int) -> Arc:
        next_states, total_weight = [], 1.0
        for transducer, state in zip(transducers, states):
            state, symbol, weight = transducer.step(state, symbol)
            next_states.append(state)
            total_weight *= weight
        return tuple(next_states), symbol, total_weight

    return Transducer(tuple(transducer.start for transducer in transducers), step)


class ArcTable(dict):
    """Transition table indexed by state id and input symbol. The start state has id 0.

    A composed transducer has thousands of states but real text reaches few of them, so each state's arcs are computed
    lazily on first access and cached.
    """

    def __init__(self, transducer: Transducer, num_symbols: int):
        super().__init__()
        self._step = transducer.step
        self._symbols = num_symbols
        self._states = [transducer.start]
        self._numbers = {transducer.start: 0}

    def __missing__(self, state_id: int) -> list[tuple[int, int, float]]:
        arcs = [
            self._step(self._states[state_id], symbol)
            for symbol in range(self._symbols)
        ]
        for state, _, _ in arcs:
            if state not in self._numbers:
                self._numbers[state] = len(self._states)
                self._states.append(state)
        self[state_id] = [
            (self._numbers[state], output_symbol, weight)
            for state, output_symbol, weight in arcs
        ]
        return self[state_id]
