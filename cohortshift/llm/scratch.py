"""Intermediate tables of one run, in the shared folder that every executor reaches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortshift.session import remove_folder, work_path


_started: ContextVar[list[Scratch] | None] = ContextVar("started", default=None)


@contextmanager
def removed_after() -> Iterator[None]:
    """Remove the tables of every Scratch that starts within this block once the block ends.

    For steps whose result is saved before the block ends, by a Scratch that started outside of it.
    """
    token = _started.set([])
    try:
        yield
    finally:
        for scratch in _started.get():
            remove_folder(scratch.spark, scratch.root)
        _started.reset(token)


class Scratch:
    """Writes DataFrames as Parquet tables of one run and reads them back.

    A table cuts the lineage like a checkpoint does, survives lost executors and
    keeps column pruning.  ``drop`` removes a table that nothing reads any more;
    tables that a lazy result still reads are left in the folder.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = work_path(spark, name)
        self.count = 0
        self.paths: dict[int, str] = {}
        if (started := _started.get()) is not None:
            started.append(self)

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        return table

    def drop(self, *tables: DataFrame | None) -> None:
        for table in tables:
            if table is not None and id(table) in self.paths:
                remove_folder(self.spark, self.paths.pop(id(table)))


def small_broadcast(table: DataFrame, size: Column | None = None, most: int = 500_000) -> DataFrame:
    """Mark a saved table for broadcasting if it has ``most`` rows, or items by ``size``, at the most.

    A larger one is returned as it is, for a join that shuffles.
    """
    items = table.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return F.broadcast(table) if items <= most else table
