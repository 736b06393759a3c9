"""Run NumPy kernels over a Spark column as Arrow UDFs, in blocks of bounded size."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderloom.sources import folders
from orderloom.sources.scratch import scratch_folder

BLOCK_SIZE = 2**19

_ARCHIVE = "orderloom-library.zip"
_distribution_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, whether or not it is installed there."""
    package_dir = Path(__file__).parents[1]
    with _distribution_lock:
        if not package_dir.is_dir() or any(
            path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{scratch_folder(spark, 'library')}/{_ARCHIVE}"
        folders.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def iter_blocks(values: pa.Array, block_size: int = BLOCK_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array.

    Each slice contains at most ``block_size`` bytes or elements, not counting its last row.
    """
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length_func(values).fill_null(0).to_numpy().astype(np.int64) + 1
    block_ids = (np.cumsum(sizes) - sizes) // block_size
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(values)]
    ):
        yield values[start:end]


def make_kernel_udf(
    spark: SparkSession,
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    block_size: int = BLOCK_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to each block of a column (see :func:`iter_blocks`).

    The kernel is broadcast along with any model it references, so the model size must be bounded. Each worker
    deserializes it once and reuses it across tasks.
    """
    distribute_library(spark)
    broadcast_kernel = spark.sparkContext.broadcast(kernel)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_kernel.value, iter_blocks(batch, block_size))

    # Kernels are deterministic, but marking the UDF nondeterministic stops Spark re-evaluating it for each reference.
    return F.arrow_udf(apply_kernel, result_type).asNondeterministic()
