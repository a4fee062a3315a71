"""Helpers for functions that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text that a task keeps together, in bytes. It bounds the task's memory, not the text.
SLICE_BYTES = 4 << 20
#: Text that a function gets at once. The arrays that it derives, such as features or tokens, take many times that.
CALL_BYTES = 1 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, LOWER)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = CALL_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``limit`` bytes of text; a longer text is a part of its own."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at, before = 0, 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(size, before + limit, side="right")))
            yield batch.slice(at, end - at)
            at, before = end, int(size[end - 1])


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch | dict],
    schema: str,
    columns: tuple[str, ...] = ("doc_id", "text"),
    text: str = "text",
) -> DataFrame:
    """Apply ``function`` to slices of the given columns; null texts arrive as empty ones."""
    chosen = [F.coalesce(F.col(c), F.lit("")).alias(c) if c == text else F.col(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            out = function(part)
            yield pa.RecordBatch.from_pydict(out) if isinstance(out, dict) else out

    return docs.select(*chosen).mapInArrow(run, schema)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, with A-Z in lower case, and where each text's words begin."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words, offsets = lists.flatten(), np.asarray(lists.offsets).astype(np.int64)
    offsets = offsets - offsets[0]
    full = pc.greater(pc.binary_length(words), 0)
    kept = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    return (words if kept[-1] == len(words) else words.filter(full)), kept[offsets]


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; every distinct word is hashed once."""
    from xxhash import xxh3_64_intdigest

    coded = words.dictionary_encode()
    table = np.fromiter((xxh3_64_intdigest(w, seed) for w in coded.dictionary.cast(pa.binary()).to_pylist()),
                        np.uint64, len(coded.dictionary))
    return table[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
