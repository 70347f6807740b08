"""Helpers for processing Arrow batches of text with bounded memory usage."""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from perilscope.llm.documents import sanitized_text

BATCH_BYTES = 4 * 2**20
CHUNK_BYTES = 2 * 2**20
CACHE_BYTES = 96 * 2**20

# Python memory overhead per cache entry, excluding the segment's characters and token ids.
_ENTRY_OVERHEAD_BYTES = 130
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_tokenizer_file(path: str) -> bytes:
    """Read a vocabulary file. Relative paths resolve against the `TOKENIZER_DIR` environment variable, if set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split batches at text boundaries into chunks of about `chunk_bytes`, exceeding it by at most one text."""
    for texts in batches:
        sizes = pc.binary_length(texts).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, stop in pairwise([*starts, len(texts)]):
            yield texts[start:stop]
        pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run `mapInArrow` with a batch size limit suited to text data."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    kernel_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a column computed by applying a kernel to chunks of whole texts. Each task creates the kernel once."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(kernel_factory(), iter_text_chunks(batches, chunk_bytes))

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so that the optimizer does not duplicate the call in filters on its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(sanitized_text())


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the batch size unless already configured. The JVM and Python each hold several off-heap copies of a batch."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` between consecutive offsets. Segments must be non-empty."""
    return np.add.reduceat(values, offsets[:-1], dtype=np.result_type(values, np.int64))


class SegmentEncoder:
    """Encodes texts as token ids, caching the result for repeated segments.

    Args:
        can_split: Lookup table indicating, for each pair of adjacent bytes, whether the text can be
            split between them and each side encoded independently.
        encode: Function that returns the token ids of one segment.
    """

    def __init__(self, can_split: np.ndarray, encode: Callable[[str], list[int]]):
        self._may_cut = can_split.ravel()
        self._cache = _TokenIdCache(encode)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        encoded = list(
            map(
                self._cache.__getitem__,
                segments.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        id_bytes, id_offsets = get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
            id_bytes.view(np.int32),
        )


class _TokenIdCache(dict):
    """Maps each segment to its token ids as bytes. The cache is cleared once it exceeds `CACHE_BYTES`."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode, self._size = encode, 0

    def __missing__(self, segment: str) -> bytes:
        if self._size > CACHE_BYTES:
            self.clear()
            self._size = 0
        id_bytes = self[segment] = array("i", self._encode(segment)).tobytes()
        self._size += _ENTRY_OVERHEAD_BYTES + len(segment) + len(id_bytes)
        return id_bytes
