"""Test that Python workers, which are reused across stages, release memory from earlier stages."""

import gc
import re
import weakref
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from rillwatch.llm.batches import map_texts, text_score
from rillwatch.llm.byte_bpe import BpeCodec

MEGABYTE = 1 << 20


def get_resident_bytes(pid) -> int:
    status = Path(f"/proc/{pid}/status").read_text()
    return int(re.search(r"RssAnon:\s+(\d+) kB", status)[1]) << 10


@pytest.mark.parametrize("as_column", [False, True])
def test_worker_returns_freed_memory_to_os(spark, tmp_path, as_column):
    def fragment_heap(texts):
        blocks = [np.ones(MEGABYTE // 16, np.uint8) for _ in range(16 * 200)]
        (tmp_path / "status").write_text(Path("/proc/self/status").read_text())
        # Retain a few blocks, as a cache would, so the heap cannot shrink on its own.
        cache.value.extend(blocks[::-100])
        return np.zeros(len(texts))

    cache = spark.sparkContext.broadcast([])
    df = spark.range(1, numPartitions=1).select(col("id").cast("string").alias("text"))
    if as_column:
        df.select(text_score(fragment_heap, col("text"))).collect()
    else:
        map_texts(
            df, lambda texts: {"score": fragment_heap(texts)}, "score double"
        ).collect()

    peak_status = dict(re.findall(r"(\w+):\s+(\d+)", (tmp_path / "status").read_text()))
    assert (
        get_resident_bytes(peak_status["Pid"])
        < (int(peak_status["RssAnon"]) << 10) - 150 * MEGABYTE
    )


def test_codec_is_freed_without_cyclic_gc():
    gc.disable()
    try:
        codec_ref = weakref.ref(BpeCodec({bytes([byte]): byte for byte in range(256)}))
        assert codec_ref() is None
    finally:
        gc.enable()
