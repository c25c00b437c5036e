"""Files that jobs write, and the current one of several runs into the same folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from carecost.session import new_work_path


def output_path(spark: SparkSession, name: str, output: str | None = None) -> str:
    """`name` in the output folder that the caller chose, or else a new path under the work folder."""
    return f"{output.rstrip('/')}/{name}" if output else new_work_path(spark, name)


def write_table(
    spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None, output: str | None = None
) -> DataFrame:
    """Write df as Parquet to a path that must be new, and read it back."""
    path = output_path(spark, name, output)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()), folder


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark knows, in order; none if it doesn't exist."""
    files, folder = _folder(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(folder)) if files.exists(folder) else []


def is_file(spark: SparkSession, path: str) -> bool:
    files, place = _folder(spark, path)
    return files.exists(place) and files.getFileStatus(place).isFile()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder with all it holds; callers pass only folders that they made themselves."""
    files, folder = _folder(spark, path)
    files.delete(folder, True)


def _runs(spark: SparkSession, output: str) -> list[str]:
    return [name for name in list_folder(spark, output) if name[:1] == "v" and name[1:].isdecimal()]


@contextmanager
def new_run(spark: SparkSession, output: str | None) -> Iterator[str | None]:
    """A new numbered folder in output for all files of one run, or None for none.

    When the block ends without an error, a marker makes the run the current one in a
    single step, so readers see either all of its files or all of the last run's. Earlier
    runs and any other files in output stay as they are.
    """
    if output is None:
        yield None
        return
    output = output.rstrip("/")
    run = f"{output}/v{max((int(name[1:]) for name in _runs(spark, output)), default=0) + 1:08d}"
    yield run
    spark.createDataFrame([("complete",)], "value string").coalesce(1).write.text(f"{run}/_complete")


def current_run(spark: SparkSession, output: str) -> str | None:
    """The folder of the latest complete run in output."""
    output = output.rstrip("/")
    for name in reversed(_runs(spark, output)):
        if "_SUCCESS" in list_folder(spark, f"{output}/{name}/_complete"):
            return f"{output}/{name}"
    return None
