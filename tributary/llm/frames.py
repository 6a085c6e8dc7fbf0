"""Reading document tables and naming helper columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.sources.tables import table_path

#: Characters that part words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def ids_and_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns ``doc_id`` (long) and ``text`` (null texts become empty) of ``documents``."""
    return documents.select(
        documents[id_column].cast("long").alias("doc_id"),
        F.coalesce(documents[text_column].cast("string"), F.lit("")).alias("text"),
    )


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into pieces of at most ``rows`` rows, to bound what a task holds as Python objects."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """``batches`` cut anew so that no two share a value of the integer ``key``; rows must come grouped by it."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).fill_null(np.iinfo(np.int64).min).to_numpy()
        if held and current != keys[0]:
            yield pa.concat_batches(held)
            held = []
        current = keys[-1]
        other = np.flatnonzero(keys != current)
        last = int(other[-1]) + 1 if len(other) else 0
        if last:
            yield pa.concat_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
