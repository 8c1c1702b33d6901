"""Tests for the row caching and worker initialization that reduce per-pass training overhead."""

import subprocess
import sys
from contextlib import closing
from pathlib import Path

from tickloom.models.binned_rows import BinnedRows


def test_binned_rows_are_cached_deserialized(spark):
    examples = spark.range(20).selectExpr("id", "int(id % 2) AS target")
    with closing(BinnedRows(examples, ["id"], ["id"], models=1)) as binned_rows:
        storage_level = binned_rows._blocks.getStorageLevel()
    assert storage_level.deserialized and storage_level.useDisk


def test_prepare_worker_excludes_libraries_from_gc_but_new_garbage_is_collected():
    statements = [
        "import gc",
        "from tickloom.models.workers import prepare_worker",
        "prepare_worker()",
        "assert len(gc.get_objects()) < 1000",
        "cycle = []",
        "cycle.append(cycle)",
        "prepare_worker()",
        "del cycle",
        "assert gc.collect() > 0",
    ]
    subprocess.run(
        [sys.executable, "-c", "\n".join(statements)],
        check=True,
        cwd=Path(__file__).parents[1],
    )
