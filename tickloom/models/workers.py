"""Reduce Python worker overhead across the hundreds of short tasks in a model fit."""

from __future__ import annotations

import gc
import pickle
import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A worker only exceeds this many GC-tracked objects because of imported libraries.
LIBRARY_OBJECTS = 20_000
# Just below the largest allocation that, when freed, raises glibc's trim threshold so it retains more free memory.
KEPT_BYTES = 31 << 20


def prepare_worker() -> None:
    """Reduce garbage collection and allocation overhead, which can exceed the cost of the task itself.

    Otherwise the collection after each task would traverse all imported libraries, and memory for temporary
    arrays would be released to the OS and faulted back in page by page.
    """
    if len(gc.get_objects()) > LIBRARY_OBJECTS:
        gc.collect()
        gc.freeze()
    np.empty(KEPT_BYTES, np.uint8)


class PrepickledFunction:
    """Callable wrapper that pickles a function and its dependencies once instead of on every pass."""

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args, **settings):
        return self._function(*args, **settings)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
