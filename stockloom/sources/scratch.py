"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stockloom.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir``.

    It lasts as long as the surrounding ``scratch_scope`` or, outside any, as the application.
    """
    temp_dir = files.TemporaryFolder(spark, _get_scratch_root(spark))
    if (scope := _scope.get()) is not None:
        scope.callback(temp_dir.release)
    return temp_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the scope.

    Can also be used as a decorator.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer an accurate size for join planning.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
