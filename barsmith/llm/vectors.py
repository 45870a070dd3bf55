"""Embedding columns as matrices."""

import numpy as np
import pyarrow as pa


def usable_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows that hold a usable vector, the values of all of them end to end as
    doubles, and their lengths. A vector is usable when it isn't null or empty
    and all its components are finite numbers."""
    column = column.cast(pa.large_list(pa.float64()))
    offsets = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(values))])
    lengths = np.diff(offsets)
    good = (lengths > 0) & (bad[offsets[1:]] == bad[offsets[:-1]]) & column.is_valid().to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(good)
    keep = np.zeros(len(values) + 1, np.int64)
    np.add.at(keep, offsets[:-1][rows], 1)
    np.add.at(keep, offsets[1:][rows], -1)
    return rows, values[np.cumsum(keep)[:-1] > 0], lengths[rows]
