"""Helpers for functions that Spark maps over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut texts into runs of about ``most_bytes``, or of a single longer text: first text and how many."""
    upto = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))
    first = 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + most_bytes, "right")))
        yield first, end - first
        first = end


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches so that no group of equal keys is divided.

    Yields tables with the first row number of each of their groups.  The keys are
    whole numbers without nulls, and the batches are sorted by them.
    """
    rest: pa.Table | None = None

    def starts(table: pa.Table) -> np.ndarray:
        new = np.ones(table.num_rows, bool)
        new[1:] = False
        for key in keys:
            values = table[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        first = starts(table)
        if len(first) > 1:
            yield table.slice(0, first[-1]), first[:-1]
        rest = table.slice(first[-1])
    if rest is not None:
        yield rest, np.zeros(1, int)
