"""Memory of functions on batches of texts."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from carbonledger.llm.byte_bpe import ByteBpe
from carbonledger.llm.columnar import slices
from carbonledger.llm.quality import text_features


@pytest.mark.parametrize("derive", ["features", "tokens"])
def test_derived_arrays_stay_small_on_a_large_batch(tokenizer, derive):
    """Two workers of an executor hold such arrays at once, beside its heap."""
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"text": [" ".join(rng.choices(words, k=400)) for _ in range(2000)]})
    assert batch.nbytes > 4 << 20
    function = text_features if derive == "features" else ByteBpe.load(tokenizer).encode
    tracemalloc.start()
    try:
        for part in slices([batch], "text"):
            function(part["text"])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 48 << 20
