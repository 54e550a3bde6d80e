"""Groups of rows that arrive sorted, cut so that no group is split."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Rows at which a new group begins; ``keys`` are whole-number columns without NULLs."""
    changed = np.zeros(batch.num_rows, dtype=bool)
    changed[:1] = True
    for key in keys:
        values = batch.column(key).to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """The rows of sorted ``batches`` again, each group of equal ``keys`` whole within one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cut = group_starts(batch, keys)[-1]
        if held and (cut or any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys)):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)
