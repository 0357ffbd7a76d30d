"""Run array code over text columns in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 2 << 20  # text handled at once; a single longer text is a batch of its own
_MAX_SENT = "spark.sql.execution.arrow.maxBytesPerBatch"
_SENT_BYTES = 16 << 20


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``limit`` bytes together."""
    sizes = batch.column(text).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(sizes.buffers()[1], dtype=np.int64)
    ends = np.cumsum(np.diff(offsets[sizes.offset:sizes.offset + len(sizes) + 1]))
    at = 0
    while at < len(ends):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def map_batches(docs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str,
                text: str = "text") -> DataFrame:
    """``mapInArrow`` with batches that hold some megabytes of text each."""
    conf = docs.sparkSession.conf
    if _MAX_SENT not in conf.getAll:  # the user's own setting stays
        conf.set(_MAX_SENT, str(_SENT_BYTES))
    return docs.mapInArrow(lambda batches: run(part for batch in batches for part in slices(batch, text)), schema)


def map_texts(docs: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
              schema: str, carry: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Columns ``carry`` of every row of ``docs`` with what a function makes of its text, some megabytes at a time.

    ``make`` runs once per task and returns the function, so that a task can
    load a model or keep a cache.  The function returns the columns of ``schema``.
    """
    names = list(carry)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            made = apply(batch)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *made.columns], [*names, *made.schema.names])

    kinds = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in names)
    return map_batches(docs.select(*dict.fromkeys([*names, text])), run, kinds + schema, text)
