"""Range asymmetric numeral system over one static table, many lanes at a time.

A block of ids is dealt over lanes: with ``k`` lanes, id ``i`` belongs to lane
``i % k``. Each lane is a coder of its own with a 64-bit state, so NumPy takes one
step in all lanes of all blocks of a batch together. The final states and the
number of words of each lane are the checkpoints from which a reader decodes the
lanes side by side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE_IDS = 512
TABLE_BITS = 18
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass(frozen=True)
class Table:
    """Frequencies that add up to ``2 ** TABLE_BITS``, and for each slot its symbol."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Table:
        """Scale the counts; every symbol that occurs keeps a frequency of 1 at least."""
        size = 1 << TABLE_BITS
        used = counts > 0
        if used.sum() > size:
            raise ValueError(f"more than {size} different symbols")
        spare = size - int(used.sum())
        frequency = used + np.floor(counts / max(1, counts.sum()) * spare).astype(np.int64)
        if used.any():
            frequency[np.argmax(counts)] += size - frequency.sum()
        start = np.cumsum(frequency) - frequency
        symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), frequency)
        return cls(frequency.astype(np.uint64), start.astype(np.uint64), symbol)


def _lanes(sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """For blocks of the given sizes: lanes per block; first id, stride and length of each lane."""
    lanes = -(-sizes // LANE_IDS)
    block = np.repeat(np.arange(len(sizes)), lanes)
    within = np.arange(len(block)) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    first = np.repeat(np.cumsum(sizes) - sizes, lanes) + within
    stride = lanes[block]
    length = -(-(sizes[block] - within) // np.maximum(stride, 1))
    return lanes, first, stride, length


def encode(ids: np.ndarray, sizes: np.ndarray, table: Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Encode the blocks that follow each other in ``ids``.

    Returns lanes per block, and for all lanes in order their final states, their
    numbers of words and their words.
    """
    lanes, first, stride, length = _lanes(sizes)
    order = np.argsort(-length, kind="stable")
    first, stride, sorted_length = first[order], stride[order], length[order]
    steps = int(sorted_length[0]) if len(order) else 0
    state = np.full(len(order), LOWEST)
    words = np.zeros((steps, len(order)), np.uint32)
    written = np.zeros((steps, len(order)), bool)
    bits, limit_shift = np.uint64(TABLE_BITS), np.uint64(63 - TABLE_BITS)
    for step in range(steps - 1, -1, -1):
        active = np.searchsorted(-sorted_length, -step, side="left")
        symbol = ids[first[:active] + step * stride[:active]]
        f, x = table.frequency[symbol], state[:active]
        full = x >= (f << limit_shift)
        words[step, :active], written[step, :active] = x, full
        x = np.where(full, x >> WORD, x)
        quotient = x // f
        state[:active] = (quotient << bits) + (x - quotient * f) + table.start[symbol]
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    written, words = written.T[back], words.T[back]
    return lanes, state[back], written.sum(1).astype(np.uint32), words[written]


def decode(sizes: np.ndarray, states: np.ndarray, counts: np.ndarray, words: np.ndarray, table: Table) -> np.ndarray:
    """The ids of blocks of the given sizes, from what :func:`encode` returned."""
    _, first, stride, length = _lanes(sizes)
    order = np.argsort(-length, kind="stable")
    first, stride, sorted_length = first[order], stride[order], length[order]
    state = states[order].copy()
    at = (np.cumsum(counts, dtype=np.int64) - counts)[order]
    words = np.append(words, np.uint32(0))
    ids = np.zeros(int(sizes.sum()), np.uint32)
    bits, mask = np.uint64(TABLE_BITS), np.uint64((1 << TABLE_BITS) - 1)
    for step in range(int(sorted_length[0]) if len(order) else 0):
        active = np.searchsorted(-sorted_length, -step, side="left")
        x = state[:active]
        slot = x & mask
        symbol = table.symbol[slot]
        ids[first[:active] + step * stride[:active]] = symbol
        x = table.frequency[symbol] * (x >> bits) + slot - table.start[symbol]
        low = x < LOWEST
        state[:active] = np.where(low, (x << WORD) | words[np.minimum(at[:active], len(words) - 1)], x)
        at[:active] += low
    return ids
