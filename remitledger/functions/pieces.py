"""Short runs of a column of texts, for Python functions whose results are much larger than the text.

Spark hands Python up to 64 MB of a column at once. A function that takes it in
pieces, and yields a result for each, needs memory for one piece's results only.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

PIECE_BYTES = 1 << 20


def spans(texts: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive runs of about ``size`` bytes, and at least one text, that together are the column."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return ((start, end - start) for start, end in zip(cuts, cuts[1:], strict=False) if end > start)


# Ship this module's code with the functions that use it, so Python workers
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
