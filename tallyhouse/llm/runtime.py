"""Session setup required to run this package's Arrow functions on executors."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

import tallyhouse
from tallyhouse.files import Folder
from tallyhouse.scratch import new_scratch_path
from tallyhouse.session import RUNTIME_DEFAULTS, apply_defaults

CORPUS_DEFAULTS = RUNTIME_DEFAULTS | {
    # Document sizes vary too much for a row limit alone to bound the batch size.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Each step materializes its output, after which its shuffle files only waste disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def prepare_session(spark: SparkSession) -> None:
    """Apply the Spark defaults for large texts and ship this library to the executors once."""
    apply_defaults(spark, CORPUS_DEFAULTS)
    _ship_library(spark.sparkContext)


@cache
def _ship_library(context: SparkContext) -> None:
    package_dir = Path(tallyhouse.__file__).parent
    if not package_dir.is_dir():
        # The package was imported from an archive, which was already shipped at job submission.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    spark = SparkSession.active()
    folder = Folder(spark, new_scratch_path(spark))
    name = f"tallyhouse-{uuid4().hex}.zip"
    folder.publish(name, buffer.getvalue())
    context.addPyFile(f"{folder.path}/{name}")


def map_small_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to Arrow tables of complete groups, sorted by `key`, which must be non-null.

    Unlike `applyInArrow`, each call receives thousands of groups, which suits groups of a few rows.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            last_group_start = pc.index(table[key], table[key][-1]).as_py()
            if last_group_start:
                yield from func(table[:last_group_start]).to_batches()
            buffered = table[last_group_start:].to_batches()
        if buffered:
            yield from func(pa.Table.from_batches(buffered)).to_batches()

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(map_partition, schema)
    )
