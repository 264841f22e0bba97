"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

An aggregate that several later steps need is written there once. The large input is then not
scanned again, the result outlives any executor, and Spark plans the later joins on its true size.
"""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spendreach.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="spendreach-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch directory path."""
    return f"{_scoped_scratch_dir.get() or get_checkpoint_dir(spark)}/spendreach-{uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Store the block's scratch data in a new directory and delete it on exit.

    DataFrames created in the block may depend on that data, so consume them before it exits.
    """
    scratch_dir = new_scratch_dir(spark)
    token = _scoped_scratch_dir.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch_dir.reset(token)
        file_system, path = files.resolve_path(spark, scratch_dir)
        file_system.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to scratch storage and read it back to truncate its lineage."""
    scratch_dir = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_dir)
