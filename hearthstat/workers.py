"""Memory tuning for Python workers that run many short tasks on large arrays."""

from __future__ import annotations

import gc

import numpy as np

# An array task creates far fewer objects than this, while importing its libraries creates far more.
MAX_TASK_OBJECTS = 10_000
# glibc malloc reuses freed blocks up to the largest size it has seen, provided that size is under 32 MB.
REUSED_BLOCK_BYTES = 31 * 2**20


def tune_worker_memory() -> None:
    """Reduce per-task garbage collection and per-batch allocation overhead in this process.

    Spark runs the garbage collector after each task, so library objects are frozen to exclude them from the scan.
    Allocating one large block raises malloc's mmap threshold, so working arrays are reused instead of being
    returned to the OS and then zeroed and mapped again for the next batch.
    """
    if len(gc.get_objects()) > MAX_TASK_OBJECTS:
        gc.collect()
        gc.freeze()
    np.empty(REUSED_BLOCK_BYTES, np.uint8)
