"""Arrow batches in portions, and the tokenizer files."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

PORTION = 4 << 20  # bytes of text, or list elements


def portions(batches: Iterator[pa.Array | pa.RecordBatch], column: str | None = None) -> Iterator[pa.Array | pa.RecordBatch]:
    """The same rows in slices of at most PORTION each, so that long texts do not pile up in memory; a larger row comes alone.

    `column` names the texts or lists of a record batch.
    """
    for rows in batches:
        values = rows if column is None else rows[column]
        measure = pa.compute.list_value_length if pa.types.is_list(values.type) else pa.compute.binary_length
        ends = np.cumsum(measure(values).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        begin = 0
        while begin < len(rows):
            done = int(ends[begin - 1]) if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + PORTION, "right")))
            yield rows.slice(begin, end - begin)
            begin = end


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
