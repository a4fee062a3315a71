"""Rearrange texts for training a model to fill in their middle.

A text is cut in units: runs of the letters A-Z and single other characters. Two
places between units divide it into prefix, middle and suffix, and the middle goes
to the end, behind sentinels that name the parts. Places and form come from a
digest of the document's id, so a rerun gives the same texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonledger.llm.byte_bpe import text_bytes
from carbonledger.llm.columnar import map_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Draws per document: two places, whether the text is rearranged, and in which order.
DRAWS = ("first", "second", "moved", "order")


def draws(doc_id: Column, seed: str) -> list[Column]:
    """Four 32-bit numbers for each document, from the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(name) for i, name in enumerate(DRAWS)]


def split_units(texts: pa.Array) -> pa.ListArray:
    """The units of each text, in order; together they are the text."""
    data, offsets = text_bytes(texts)
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    begins = (data & 0xC0) != 0x80
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.append(np.flatnonzero(begins), len(data))
    units = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets).astype(np.int32), units)


def rearrange(part: pa.RecordBatch, moved_percent: int, suffix_first_percent: int) -> dict:
    texts, lists = part["text"], split_units(part["text"])
    count = np.diff(np.asarray(lists.offsets)).astype(np.int64)
    first, second, moved, order = (part[name].to_numpy() for name in DRAWS)
    cuts = np.sort([first % (count + 1), second % (count + 1)], axis=0)

    units, parent = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    ordinal = np.arange(len(units)) - np.asarray(lists.offsets)[parent]
    role = (ordinal >= cuts[0][parent]).astype(np.int8) + (ordinal >= cuts[1][parent])

    def piece(wanted: int, size: np.ndarray) -> pa.Array:
        ends = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, units.filter(pa.array(role == wanted))), "")

    prefix, middle, suffix = piece(0, cuts[0]), piece(1, cuts[1] - cuts[0]), piece(2, count - cuts[1])
    marked = [pc.match_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in (PREFIX, SUFFIX, MIDDLE)]
    plain = (count == 0) | np.any(marked, axis=0) | (moved % 100 >= moved_percent)
    form = np.where(plain, "plain", np.where(order % 100 < suffix_first_percent, "spm", "psm"))
    output = pc.choose(
        pa.array(np.select([form == "plain", form == "psm"], [0, 1], 2)),
        texts,
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
    )
    return {
        "doc_id": part["doc_id"], "n": pa.array(count), "form": pa.array(form.tolist(), pa.string()),
        "prefix_chars": pa.array(pc.utf8_length(prefix).to_numpy(), pa.int64(), mask=plain),
        "middle_chars": pa.array(pc.utf8_length(middle).to_numpy(), pa.int64(), mask=plain),
        "text": output,
    }


def move_middles(docs: DataFrame, moved_percent: int = 90, suffix_first_percent: int = 20, seed: str = "1") -> DataFrame:
    """doc_id, n (units), form, prefix_chars, middle_chars and the new text of every document.

    ``moved_percent`` of the texts are rearranged, and of these ``suffix_first_percent``
    take the form ``spm`` (suffix, prefix, middle), the others ``psm``. The rest stays as
    it is, in the form ``plain`` and without lengths, as do empty texts, null ones (they
    count as empty) and texts that hold a sentinel. Repeated rows give repeated results, a missing
    doc_id counts as an empty one, and other columns are ignored.
    """
    drawn = docs.select("doc_id", "text", *draws(F.col("doc_id"), seed))
    return map_texts(
        drawn, lambda part: rearrange(part, moved_percent, suffix_first_percent),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string",
        columns=("doc_id", "text", *DRAWS),
    )


def _split_once(texts: pa.Array, mark: str) -> tuple[pa.Array, pa.Array]:
    halves = pc.split_pattern(texts, mark, max_splits=1)
    return pc.list_element(halves, 0), pc.list_element(halves, 1)


def put_back(part: pa.RecordBatch) -> pa.RecordBatch:
    """The batch with each text's parts in their first order, found by the sentinels alone."""
    form, texts = part["form"].to_numpy(zero_copy_only=False), part["text"]
    found = [texts.filter(pa.array(form == "plain"))]
    for name, marks in (("psm", (PREFIX, SUFFIX)), ("spm", (SUFFIX, PREFIX))):
        _, rest = _split_once(texts.filter(pa.array(form == name)), marks[0])
        one, rest = _split_once(rest, marks[1])
        two, middle = _split_once(rest, MIDDLE)
        prefix, suffix = (one, two) if name == "psm" else (two, one)
        found.append(pc.binary_join_element_wise(prefix, middle, suffix, ""))
    place = np.argsort(np.argsort(np.select([form == "plain", form == "psm"], [0, 1], 2), kind="stable"))
    return part.set_column(part.schema.get_field_index("text"), "text", pa.concat_arrays(found).take(pa.array(place)))


def restore_middles(moved: DataFrame) -> DataFrame:
    """The rows of :func:`move_middles` with their first texts, rebuilt from text and form."""
    return map_texts(moved, put_back, moved.schema.simpleString()[7:-1].replace(":", " "), columns=tuple(moved.columns))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of all documents' rearranged texts, and of what restoring them gives."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    moved = move_middles(docs).withColumn("output_sha256", F.sha2(F.col("text").cast("binary"), 256))
    return restore_middles(moved).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"),
    )
