"""Memory that a task needs for the texts of its part. All texts are made up for the tests."""

import tracemalloc

import numpy as np
import pyarrow as pa

from factorflow.llm import repeats


def test_removing_passages_holds_numbers_for_a_slice_of_the_texts_only():
    words = np.random.default_rng(5).integers(97, 123, (2000, 4000), dtype=np.uint8)
    texts = pa.table({"doc_id": np.arange(2000), "key": np.arange(2000), "missing_id": np.zeros(2000, bool), "text": [w.tobytes() for w in words]})
    replies = np.zeros(2000, repeats.REPLY)
    replies["key"], replies["place"], replies["windows"] = np.arange(2000), 100, 1
    told = pa.table({"text_part": [0], "data": [replies.tobytes()]})
    tracemalloc.start()
    try:
        cleaned = repeats._remove(False)(texts, told)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert cleaned.column("n_removed").to_pylist() == [repeats.WINDOW] * 2000
    assert cleaned.column("n_spans").to_pylist() == [1] * 2000
    assert most < 8 * words.size
