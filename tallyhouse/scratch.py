"""Materialization and caching of reusable intermediate results that tolerate executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.conf.get("spark.master").startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).temporary_subfolder("tallyhouse")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. Its files last until the application ends."""
    return f"{_get_application_folder(spark, shared_folder(spark))}/{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared directory as Parquet and read it back.

    This truncates the lineage and freezes non-deterministic columns. Unlike a checkpoint, it also
    lets later steps prune columns and choose join strategies from the actual data size.
    """
    return _write_and_read_back([rows], new_scratch_path(rows.sparkSession))


@contextmanager
def materialized(
    rows: DataFrame, *more: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a `with` block, deleting its files on exit.

    DataFrames in `more` are appended to the same table. They are written sequentially, so their
    shuffle files need not be on disk at the same time.
    """
    spark = rows.sparkSession
    with Folder(spark, shared_folder(spark)).working_subfolder("tallyhouse") as folder:
        yield _write_and_read_back([rows, *more], f"{folder}/rows", compression)


class Workspace:
    """Context manager for a job's intermediate tables. Unreleased tables are deleted on exit."""

    def __init__(self, compression: str | None = None) -> None:
        self._compression = compression
        self._tables: dict[DataFrame, ExitStack] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._tables)

    def keep(self, rows: DataFrame, *more: DataFrame) -> DataFrame:
        """Materialize the DataFrames as one table until it is released or the workspace exits."""
        stack = ExitStack()
        table = stack.enter_context(
            materialized(rows, *more, compression=self._compression)
        )
        self._tables[table] = stack
        return table

    def advance(
        self, previous: DataFrame, rows: DataFrame, *more: DataFrame
    ) -> DataFrame:
        """Materialize the next iteration's state, then release the previous one."""
        table = self.keep(rows, *more)
        self.release(previous)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete the files backing the given tables, which must not be read again."""
        for table in tables:
            self._tables.pop(table).close()


def _write_and_read_back(
    dfs: Sequence[DataFrame], path: str, compression: str | None = None
) -> DataFrame:
    for df in dfs:
        df.write.parquet(path, mode="append", compression=compression)
    return dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a `with` block. Lost partitions are recomputed, so it must be deterministic."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
