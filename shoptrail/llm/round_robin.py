"""Deficit round-robin scheduling of token queues, with random access to any window."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

# Number of fractional bits in the fixed-point shares and deficits.
SHARE_BITS = 31


class DeficitRoundRobin:
    """Scheduler that fills windows from queues of known length in proportion to their weights.

    Each window is one round. A queue adds its share of the remaining capacity to its deficit, sends
    the integer part as tokens, and carries the fraction into the next round. Queues are visited in
    the order they are exhausted, so an empty queue's capacity is redistributed proportionally and
    every window except the last is full.

    The token count a queue has sent after n rounds is therefore the floor of its share of the total
    capacity offered to it. A task can compute this, and hence its starting deficits, without
    replaying earlier rounds.
    """

    def __init__(self, lengths: Sequence[int], weights: Sequence[float], window: int):
        nonempty_queues = [queue for queue, length in enumerate(lengths) if length]
        self.lengths, self.window = list(lengths), window
        self.rounds = -(-sum(lengths) // window)
        self.visits = sorted(
            nonempty_queues, key=lambda queue: lengths[queue] / Fraction(weights[queue])
        )
        exact_weights = [Fraction(weights[queue]) for queue in self.visits]
        self.shares = [
            round(2**SHARE_BITS * weight / sum(exact_weights[i:]))
            for i, weight in enumerate(exact_weights)
        ]

    def sent(self, queue: int, rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens sent in the first ``rounds`` rounds by ``queue`` and by all queues visited before it."""
        remaining_tokens = sum(self.lengths)
        capacity = total_capacity = np.minimum(rounds * self.window, remaining_tokens)
        for current_queue, share in zip(self.visits, self.shares):
            remaining_tokens -= self.lengths[current_queue]
            # Multiply the high and low parts separately to avoid 64-bit overflow.
            high, low = np.divmod(capacity, 2**SHARE_BITS)
            allocated = np.clip(
                high * share + (low * share >> SHARE_BITS),
                capacity - remaining_tokens,
                self.lengths[current_queue],
            )
            if current_queue == queue:
                return allocated, total_capacity - capacity
            capacity = capacity - allocated
        raise ValueError(f"Queue {queue} is empty")

    def turns(
        self, queue: int, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the turns that send a queue's tokens in the range ``[start, stop)``.

        Returns each turn's round, start offset in the queue, and offset in the window.
        """
        first_round, last_round = self.round_of(queue, np.array([start, stop - 1]))
        if last_round - first_round < stop - start:
            rounds = np.arange(first_round, last_round + 1)
        else:
            rounds = np.unique(self.round_of(queue, np.arange(start, stop)))
        (turn_starts, preceding_starts), (turn_stops, preceding_stops) = self.sent(
            queue, rounds
        ), self.sent(queue, rounds + 1)
        is_nonempty = turn_stops > turn_starts
        return (
            rounds[is_nonempty],
            turn_starts[is_nonempty],
            (preceding_stops - preceding_starts)[is_nonempty],
        )

    def round_of(self, queue: int, positions: np.ndarray) -> np.ndarray:
        """Return the round for each token position, using binary search unless enumerating all rounds is cheaper."""
        if self.rounds < len(positions) * self.rounds.bit_length():
            return self.sent(queue, np.arange(1, self.rounds))[0].searchsorted(
                positions, "right"
            )
        rounds = np.zeros_like(positions)
        for bit in reversed(range(self.rounds.bit_length())):
            rounds = rounds + 2**bit * (
                self.sent(queue, rounds + 2**bit)[0] <= positions
            )
        return rounds


class SharedQueue:
    """Second-level round-robin scheduler that divides one queue's turns among any number of sources.

    Sources occupy consecutive ranges of the queue. Output slots are assigned to even positions before
    odd ones, recursively (bit-reversal order), so any run of slots is spread evenly over the queue. A
    source sends its next token whenever one of its positions is assigned a slot. It therefore gets its
    share of every window to within a few tokens, and its turns can be computed from its own bounds.
    """

    def __init__(self, schedule: DeficitRoundRobin, queue: int):
        self.schedule = schedule
        self.queue = queue
        self.length = schedule.lengths[queue]

    def round_of(
        self, positions: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Return each token's round, given its position in its source and the source's range ``[start, stop)``."""
        slots, length = np.zeros_like(positions), self.length
        for _ in range(self.length.bit_length()):
            n_even = (stops + 1 >> 1) - (starts + 1 >> 1)
            is_even = positions < n_even
            slots += ~is_even * (length + 1 >> 1)
            positions = positions - ~is_even * n_even
            starts, stops, length = (
                bound + is_even >> 1 for bound in (starts, stops, length)
            )
        return self.schedule.round_of(self.queue, slots)

    def offsets(
        self,
        rounds: np.ndarray,
        positions: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return each token's offset in its window. A source's tokens are contiguous within a window."""
        (turn_starts, preceding_starts), (turn_stops, preceding_stops) = (
            self.schedule.sent(self.queue, n) for n in (rounds, rounds + 1)
        )
        return (
            preceding_stops
            - preceding_starts
            + self._dealt(turn_stops, starts)
            - self._dealt(turn_starts, stops)
            + positions
        )

    def _dealt(self, n_slots: np.ndarray, n_positions: np.ndarray) -> np.ndarray:
        """Count how many of the first ``n_slots`` slots are assigned to the first ``n_positions`` queue positions."""
        n_assigned, length = np.zeros_like(n_slots), self.length
        for _ in range(self.length.bit_length() + 1):
            n_even = length + 1 >> 1
            is_even = n_slots < n_even
            n_assigned += ~is_even * (n_positions + 1 >> 1)
            n_slots = n_slots - ~is_even * n_even
            n_positions, length = (
                bound + is_even >> 1 for bound in (n_positions, length)
            )
        return n_assigned
