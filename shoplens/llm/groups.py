"""Comparing the members of small groups inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Rows of a group that are compared with all others at once.
ROWS_AT_ONCE = 512


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The groups of two rows or more in rows sorted by their first column.

    Yields the other columns of each group as arrays. A group may go over the
    end of a batch; its rows are then carried on to the next one.
    """
    carried: list[np.ndarray] = []
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if carried:
            columns = [np.concatenate(pair) for pair in zip(carried, columns)]
        if not len(columns[0]):
            continue
        cuts = np.flatnonzero(columns[0][1:] != columns[0][:-1]) + 1
        starts = np.concatenate([[0], cuts])
        for a, b in zip(starts[:-1][np.diff(starts) > 1], starts[1:][np.diff(starts) > 1]):
            yield tuple(c[a:b] for c in columns[1:])
        carried = [c[starts[-1]:] for c in columns]
    if carried and len(carried[0]) > 1:
        yield tuple(carried[1:])


def roots(linked: np.ndarray) -> np.ndarray:
    """For each member, the smallest position that links lead to; linked is symmetric and true on its diagonal."""
    label = np.arange(len(linked))
    while True:
        low = np.where(linked, label[None, :], len(linked)).min(1)
        low = np.minimum(low, low[low])
        if (low == label).all():
            return label
        label = low


def star_edges(ids: np.ndarray, linked: Callable[[slice], np.ndarray]) -> pa.RecordBatch:
    """Edges (a, b) from each member that has links to the smallest id it is joined with.

    linked(rows) tells which members those rows are linked with.
    """
    table = np.concatenate([linked(slice(i, i + ROWS_AT_ONCE)) for i in range(0, len(ids), ROWS_AT_ONCE)])
    root = roots(table)
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    moved = ids != least[root]
    return pa.record_batch([pa.array(ids[moved]), pa.array(least[root][moved])], ["a", "b"])
