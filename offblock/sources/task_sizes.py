"""Task size limits that keep sorts and aggregations in memory regardless of input size.

A flight takes about 12 bytes in Parquet and 300 in a sorter or hash table. At Spark's default of
128 MB, a scan task would hold ten million flights and have to spill gigabytes to disk.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from offblock.session import temporarily
from offblock.sources.files import Location
from offblock.sources.scratch import materialize

TASK_FILE_BYTES = 8 << 20
# About 400,000 flights. Adaptive execution would otherwise assign four times as many per task.
TASK_SHUFFLE_BYTES = 16 << 20
_FILES_PER_TASK = 8
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_lock = Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_settings_stacks: defaultdict[SparkSession, ExitStack] = defaultdict(ExitStack)


@contextmanager
def bounded_tasks(
    spark: SparkSession, shuffled: DataFrame | None = None
) -> Iterator[None]:
    """Limit scans within this context to about ``TASK_FILE_BYTES`` per task.

    Shuffles get at least one partition per ``TASK_FILE_BYTES`` of the input files of ``shuffled``,
    and adaptive execution coalesces or splits partitions to about ``TASK_SHUFFLE_BYTES``. Stricter
    session settings are preserved. Jobs may run concurrently; the last one to exit restores the
    original settings.
    """
    files = [] if shuffled is None else shuffled.inputFiles()
    partitions = (
        sum(Location.of_uri(spark, file).size() for file in files) // TASK_FILE_BYTES
    )
    with _lock:
        _settings_stacks[spark].enter_context(
            temporarily(spark, _get_task_size_overrides(spark, partitions))
        )
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _settings_stacks.pop(spark).close()


def materialize_with_bounded_tasks(df: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``df`` to scratch storage under ``bounded_tasks``."""
    with bounded_tasks(df.sparkSession, shuffled=df):
        return materialize(df, label)


def _get_task_size_overrides(spark: SparkSession, partitions: int) -> dict[str, str]:
    limits = {
        "spark.sql.files.maxPartitionBytes": TASK_FILE_BYTES,
        "spark.sql.files.openCostInBytes": TASK_FILE_BYTES // _FILES_PER_TASK,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_SHUFFLE_BYTES,
    }
    overrides = {
        key: str(limit)
        for key, limit in limits.items()
        if _parse_byte_size(spark.conf.get(key)) > limit
    }
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    if partitions > int(spark.conf.get(_INITIAL_PARTITIONS, default_partitions)):
        overrides[_INITIAL_PARTITIONS] = str(partitions)
    return overrides


def _parse_byte_size(size: str) -> int:
    """Convert a Spark size string, such as ``128m``, to bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
