"""Staging of intermediate tables for iterative operators that run dozens of passes."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from contextvars import copy_context
from functools import wraps

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from tickloom import workspace


def stage(rows: DataFrame) -> DataFrame:
    """Write an intermediate result to shared storage and release the native memory used to plan it."""
    staged_df = workspace.stage(rows)
    _trim_native_heap(rows.sparkSession)
    return staged_df


def stored(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to stage its result and then clean up its intermediate staged tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with workspace.scratch_scope():
            return caller_context.run(stage, compute(*args, **kwargs))

    return wrapper


def _trim_native_heap(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the OS, if it supports the command.

    Each pass compiles code and starts threads, and the C allocator retains the memory they free. Over a long job
    this adds up to about 150 MB of off-heap memory, which counts towards the container's memory limit.
    """
    jvm = spark._jvm
    args = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    args[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    args[1] = "systemTrimNativeHeap"
    # The MBean server's implementation class is not exported, so look up the method on its interface.
    methods = jvm.Class.forName("javax.management.MBeanServerConnection").getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JError):
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(), args
        )
