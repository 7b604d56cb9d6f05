"""Groups of linked rows inside one task.

A task that compares the rows of a shard may find as many pairs as the square
of a group of copies.  It keeps only what later steps need: one link from each
row to the smallest row of its group in the shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd


def smallest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For rows 0 to ``size - 1`` linked in pairs ``(a, b)``: the smallest row each can reach."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        joined = label.copy()
        np.minimum.at(joined, label[a], low)
        np.minimum.at(joined, label[b], low)
        while not np.array_equal(joined, shorter := joined[joined]):
            joined = shorter
        if np.array_equal(joined, label):
            return label
        label = joined


class Links:
    """Collects links between rows and reduces them whenever there are many."""

    LIMIT = 1_000_000

    def __init__(self, size: int):
        self._size = size
        self._a: list[np.ndarray] = []
        self._b: list[np.ndarray] = []
        self._held = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        self._a.append(a)
        self._b.append(b)
        self._held += len(a)
        if self._held > self.LIMIT + self._size:
            rows, roots = self.to_smallest()
            self._a, self._b, self._held = [rows], [roots], len(rows)

    def to_smallest(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked row but the smallest of its group, and that smallest row."""
        if not self._held:
            return np.zeros(0, int), np.zeros(0, int)
        label = smallest_linked(self._size, np.concatenate(self._a), np.concatenate(self._b))
        rows = np.flatnonzero(label != np.arange(self._size))
        return rows, label[rows]


def by_shard(function: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]):
    """For ``mapInPandas`` over partitions sorted by column ``shard``.

    ``function`` gets the rows of several whole shards and where each starts,
    with the number of rows at the end.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of one shard, which may go on
        for batch in batches:
            if not len(batch):
                continue
            before = (held[-1] if held else batch)["shard"].iat[-1 if held else 0]
            starts = np.flatnonzero(np.diff(batch["shard"], prepend=before))
            if len(starts):
                rows = pd.concat([*held, batch.iloc[: starts[-1]]], ignore_index=True)
                edges = np.flatnonzero(np.diff(rows["shard"])) + 1
                yield function(rows, np.array([0, *edges, len(rows)]))
                held, batch = [], batch.iloc[starts[-1] :]
            held.append(batch)
        if held:
            rows = pd.concat(held, ignore_index=True)
            yield function(rows, np.array([0, len(rows)]))

    return run
