"""Test how much memory a Python worker retains after its task completes."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipesift.llm.batches import map_batches


def resident_mb():
    return (
        int(Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0])
        / 1024
    )


def test_task_releases_working_memory(spark, monkeypatch):
    df, retained_arrays = spark.range(1), []
    monkeypatch.setattr(type(df), "mapInArrow", lambda _df, task, _schema: task)

    def allocate_arrays(_batches):
        arrays = [np.ones(8_000) for _ in range(2_000)]
        doubled = [pc.multiply(pa.array(array), 2) for array in arrays]
        # A few long-lived arrays, like a cached model, keep the heap from shrinking on its own.
        retained_arrays.extend(arrays[99::100])
        yield {"n": [len(doubled)]}

    task = map_batches(df, allocate_arrays, "n long")
    baseline_mb = resident_mb()
    assert [batch["n"].to_pylist() for batch in task(iter([]))] == [[2_000]]
    assert resident_mb() - baseline_mb < 40
