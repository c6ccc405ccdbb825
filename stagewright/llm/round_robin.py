"""Closed-form deficit round-robin scheduling (Shreedhar and Varghese, 1995) for token queues.

In every round, each queue is credited a quantum: its share of the round's tokens. It emits as many
whole tokens as its credit allows and carries the remainder, its deficit, into the next round. When
a queue is exhausted, its share is redistributed to the others.

Between two such events, a queue's credit is a linear function of the round number. Each task can
therefore compute the deficits for any round independently, and the combined output of all tasks
matches a single sequential pass over the queues.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from stagewright.llm.arrays import GroupIndex, segment_ids, ranges, run_start_mask

# Credit uses fixed-point arithmetic so that sums are exact. A queue can hold up to 2**46 tokens.
_FRACTION_BITS = 16
_CELLS_AT_ONCE = 1 << 20


class DeficitRoundRobin:
    """Interleaves queues in proportion to their weights. Sizes and weights must be positive."""

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], tokens_per_round: int
    ):
        self._sizes = np.array(sizes, np.int64)
        required_credit = self._sizes << _FRACTION_BITS
        first_round = 0
        credit = np.zeros(len(required_credit), np.int64)
        phases = []
        while (is_active := credit < required_credit).any():
            shares = np.array(weights, np.float64) * is_active
            quanta = np.ceil(
                shares / shares.sum() * (tokens_per_round << _FRACTION_BITS)
            )
            quanta = quanta.astype(np.int64)
            phases.append((first_round, credit, quanta))
            n_rounds = int(
                (-((credit - required_credit)[is_active] // quanta[is_active])).min()
            )
            first_round = first_round + n_rounds
            credit = credit + n_rounds * quanta
        self._first_rounds, self._credits, self._quanta = (
            np.array([phase[i] for phase in phases], np.int64) for i in range(3)
        )

    def served(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Count the tokens emitted by `queues` before `rounds`, using NumPy broadcasting."""
        phase = np.searchsorted(self._first_rounds, rounds, "right") - 1
        elapsed = rounds - self._first_rounds[phase]
        credit = self._credits[phase, queues] + elapsed * self._quanta[phase, queues]
        return np.minimum(credit >> _FRACTION_BITS, self._sizes[queues])

    def round_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Return the round in which `queue` emits the token at each zero-based offset."""
        required_credit = (token_offsets + 1) << _FRACTION_BITS
        phase = np.searchsorted(self._credits[:, queue], required_credit) - 1
        elapsed = (required_credit - self._credits[phase, queue] - 1) // self._quanta[
            phase, queue
        ]
        return self._first_rounds[phase] + elapsed

    def position_of(self, queue: int, token_offsets: np.ndarray) -> np.ndarray:
        """Map token offsets in `queue` to positions in the interleaved stream."""
        rounds = GroupIndex(self.round_of(queue, token_offsets))
        other_queues = np.delete(np.arange(len(self._sizes)), queue)
        n_preceding = np.empty(len(rounds.keys), np.int64)
        chunk_size = max(1, _CELLS_AT_ONCE // len(self._sizes))
        for start in range(0, len(n_preceding), chunk_size):
            # Lower-numbered queues have already been served in the current round.
            rounds_done = rounds.keys[start : start + chunk_size, None] + (
                other_queues < queue
            )
            n_preceding[start : start + chunk_size] = self.served(
                other_queues, rounds_done
            ).sum(axis=1)
        return n_preceding[rounds.index] + token_offsets

    def turns(
        self, queue: int, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split ranges of `queue` by round and return each part's range index, start and length."""
        first_round = self.round_of(queue, starts)
        n_rounds = self.round_of(queue, starts + lengths - 1) - first_round + 1
        # A queue with a quantum below one token skips most rounds, so enumerate its tokens instead.
        n_steps = np.minimum(n_rounds, lengths)
        range_idx = segment_ids(n_steps)
        step = ranges(0, n_steps)
        token_rounds = self.round_of(queue, starts[range_idx] + step)
        rounds = np.where(
            (n_rounds > lengths)[range_idx], token_rounds, first_round[range_idx] + step
        )
        is_distinct = run_start_mask(range_idx) | run_start_mask(rounds)
        range_idx = range_idx[is_distinct]
        rounds = rounds[is_distinct]

        begin = np.maximum(self.served(queue, rounds), starts[range_idx])
        end = np.minimum(self.served(queue, rounds + 1), (starts + lengths)[range_idx])
        is_nonempty = end > begin
        return range_idx[is_nonempty], begin[is_nonempty], (end - begin)[is_nonempty]
