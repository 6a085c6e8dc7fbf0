"""Starting file streams and running them to completion as incremental batches.

Jobs run with ``trigger(availableNow=True)``: each run processes everything
that arrived since the last committed batch and stops, the way a scheduled
incremental job runs. The checkpoint carries offsets and state between runs,
so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tributary.sources.tables import table_path


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files that appear under ``path`` (any depth), with an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.parquet(path)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Stream table ``name`` of ``tables_dir`` from its first file, on any storage that Spark reads.

    The path is given as a pattern that only it matches: Spark then lists it
    itself, and accepts a single file as well as a folder.
    """
    path = table_path(tables_dir, name)
    return read_parquet_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def run_available_now(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available, commit, and stop; re-raise the query's failure if any."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_until_idle(writer: DataStreamWriter) -> StreamingQuery:
    """Process batch after batch, also of what arrives meanwhile, until nothing is left; re-raise a failure."""
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return query


@contextmanager
def stream_settings(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Start queries under ``settings`` (dots written as ``__``, after ``spark.sql.``); they are put back afterwards.

    A query keeps those that shape its state in its checkpoint, also when it is restarted under others.
    """
    wanted = {f"spark.sql.{name.replace('__', '.')}": value for name, value in settings.items()}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
