"""Benchmark passages in documents, found by the q-gram lemma.

A passage of m bytes within k edits of a benchmark item still shares at least
m + 1 - q - k*q of the item's q-grams with it, and their positions in document
and item differ by nearly the same amount: they lie in a narrow diagonal band.
Shared q-grams are counted in bands that overlap by half, so any k + 1
neighbouring diagonals lie in one of them. Bands that reach the bound are
verified by banded alignment. A q-gram that an item repeats in close succession
counts for all bands in between at once, so that ruler lines and the like take
time in proportion to their length. The benchmark is taken in blocks of bounded
size, each sent to all tasks; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.frames import ids_and_texts, read_documents
from tributary.sources.tables import table_path

#: The bound is above zero for items of any length as long as GRAM * EDIT_RATE is at most a half.
GRAM = 10
#: Edits allowed for each byte of an item.
EDIT_RATE = 0.05
#: Bytes of benchmark text that are searched for at once.
BLOCK_BYTES = 4_000_000
#: A q-gram that an item repeats counts as at most about this many groups of places.
GROUPS = 16
#: Diagonals aligned at once.
STRIP = 65_536
PRESENCE_BITS = 22
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LEAK = "doc_id long, item_id long, edits int, similarity double"


def normalised(text: str) -> bytes:
    """Lower case, each run of white space as one blank."""
    return " ".join(text.lower().split()).encode()


def gram_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each GRAM bytes in a row."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    if len(codes) < GRAM:
        return codes[:0]
    two = codes[:-1] * MULTIPLIER + codes[1:]
    four = two[:-2] * (MULTIPLIER * MULTIPLIER) + two[2:]
    power = MULTIPLIER * MULTIPLIER * MULTIPLIER * MULTIPLIER
    hashes = (four[:-6] * power + four[4:-2]) * (MULTIPLIER * MULTIPLIER) + two[8:]
    return (hashes ^ (hashes >> np.uint64(31))) * MULTIPLIER


def least_edits(item: bytes, data: bytes, first: int, last: int) -> int:
    """Fewest edits between ``item`` and any part of ``data`` aligned on the diagonals ``first`` to ``last``."""
    width = last - first + 1
    codes = np.full(len(item) + width, -1, np.int16)
    low, high = max(first, 0), min(first + len(codes), len(data))
    if high > low:
        codes[low - first:high - first] = np.frombuffer(data, np.uint8)[low:high]
    place = np.arange(width, dtype=np.int32)
    row = np.zeros(width, np.int32)
    for at, byte in enumerate(item):
        best = row + (codes[at:at + width] != byte)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - place) + place
    return int(row.min())


class GramIndex:
    """The q-grams of a block of benchmark items (id, normalised text)."""

    def __init__(self, items: list[tuple[int | None, bytes]]):
        self.items = [(i, t) for i, t in items if len(t) >= GRAM]
        self.short = [(i, t) for i, t in items if 0 < len(t) < GRAM]
        sizes = np.array([len(t) for _, t in self.items], np.int64)
        self.edits = (sizes * EDIT_RATE).astype(np.int64)
        self.needed = sizes + 1 - GRAM - self.edits * GRAM
        found = [gram_hashes(t) for _, t in self.items]
        hashes = np.concatenate([np.zeros(0, np.uint64), *found])
        owner = np.repeat(np.arange(len(found)), [len(h) for h in found])
        offset = np.concatenate([np.zeros(0, np.int64), *[np.arange(len(h)) for h in found]])
        self.band = 2 * (int(self.edits.max(initial=0)) + 1)
        order = np.lexsort((offset, owner, hashes))
        hashes, owner, offset = hashes[order], owner[order], offset[order]
        far = np.diff(offset) > np.maximum(self.band, sizes[owner[1:]] // GROUPS)
        new = np.concatenate([[True], (np.diff(owner) != 0) | (hashes[1:] != hashes[:-1]) | far])[:len(hashes)]
        start = np.flatnonzero(new)
        self.hashes, self.owner = hashes[start], owner[start]
        self.from_offset, self.to_offset = offset[start], offset[np.append(start[1:], len(hashes)) - 1][:len(start)]
        self.present = np.zeros(1 << PRESENCE_BITS, bool)
        self.present[self.hashes >> np.uint64(64 - PRESENCE_BITS)] = True
        self.reach = int((sizes + self.edits).max(initial=0))
        self.fewest = int(self.needed.min(initial=1 << 40))

    def leaks(self, data: bytes) -> list[tuple[int | None, int, float]]:
        """(item id, edits, similarity) of every item that ``data`` holds within its edit budget."""
        found = [(i, 0, 1.0) for i, t in self.short if b" " + t + b" " in b" " + data + b" "]
        hashes = gram_hashes(data)
        at = np.flatnonzero(self.present[hashes >> np.uint64(64 - PRESENCE_BITS)])
        if len(at) < self.fewest:
            return found
        # Only places with enough shared q-grams within an item's reach can hold one.
        dense = np.flatnonzero(at[self.fewest - 1:] - at[:len(at) - self.fewest + 1] <= self.reach)
        if not len(dense):
            return found
        covered = np.zeros(len(at) + 1, np.int64)
        np.add.at(covered, dense, 1)
        np.add.at(covered, dense + self.fewest, -1)
        at = at[np.cumsum(covered[:-1]) > 0]
        low = np.searchsorted(self.hashes, hashes[at], "left")
        count = np.searchsorted(self.hashes, hashes[at], "right") - low
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        place, best = np.repeat(at, count), {}
        stretches = self._dense_stretches(self.owner[entry], place - self.to_offset[entry], place - self.from_offset[entry])
        for item, parts in stretches.items():
            text, budget = self.items[item][1], int(self.edits[item])
            if text in data:
                best[item] = 0
            elif budget:
                edits = min(least_edits(text, data, first - budget, min(first + STRIP, end) + budget)
                            for start, end in parts for first in range(start, end, STRIP))
                if edits <= budget:
                    best[item] = edits
        return found + [(self.items[k][0], e, 1 - e / len(self.items[k][1])) for k, e in best.items()]

    def _dense_stretches(self, owner: np.ndarray, low: np.ndarray, high: np.ndarray) -> dict[int, list[list[int]]]:
        """For each item the diagonals (end excluded) of bands with enough hits; a hit lies on ``low`` to ``high``."""
        if not len(owner):
            return {}
        half = self.band // 2
        shifts = np.repeat([0, half], len(owner))
        first, last = (np.tile(low, 2) + shifts) // self.band, (np.tile(high, 2) + shifts) // self.band
        lowest = int(first.min())
        span = int(last.max()) - lowest + 2
        line = (2 * np.tile(owner, 2) + (shifts > 0)) * span - lowest
        # A hit counts from its first band on, and no more after its last.
        keys, event = np.unique(np.concatenate([line + first, line + last + 1]), return_inverse=True)
        change = np.bincount(event[:len(line)], minlength=len(keys)) - np.bincount(event[len(line):], minlength=len(keys))
        dense = np.flatnonzero(np.cumsum(change) >= self.needed[np.minimum(keys // span // 2, len(self.needed) - 1)])
        lines, bands = np.divmod(keys[dense], span)
        starts = (bands + lowest) * self.band - lines % 2 * half
        ends = starts + (keys[dense + 1] - keys[dense]) * self.band
        stretches: dict[int, list[list[int]]] = {}
        for item, start, end in sorted(zip((lines // 2).tolist(), starts.tolist(), ends.tolist())):
            parts = stretches.setdefault(item, [])
            if parts and start <= parts[-1][1]:
                parts[-1][1] = max(parts[-1][1], end)
            else:
                parts.append([start, end])
        return stretches


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, bytes]]]:
    """The items of ``benchmark`` in blocks of at most about BLOCK_BYTES."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row["item_id"], normalised(row["text"] or "")))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item (``item_id``, ``text``) that it holds, with the edits between them.

    Case and white space do not matter. Items shorter than a q-gram must occur
    as they are, between blanks; empty and null ones are never found. Clean
    documents give no row. Repeated rows of either table give repeated rows.
    """
    spark = documents.sparkSession
    texts = ids_and_texts(documents, id_column, text_column)
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))

    def search(block: list[tuple[int | None, bytes]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with np.errstate(over="ignore"):
                index = GramIndex(shared.value)
                for batch in batches:
                    rows = [(doc_id, *leak) for doc_id, text in
                            zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                            for leak in index.leaks(normalised(text.as_py()))]
                    columns = list(zip(*rows)) or [()] * 4
                    types = (pa.int64(), pa.int64(), pa.int32(), pa.float64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                     ["doc_id", "item_id", "edits", "similarity"])

        return texts.mapInArrow(scan, LEAK)

    found = [search(block) for block in _blocks(items)]
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], LEAK)


def drop_leaking_documents(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, columns unchanged; rows without an id stay."""
    leaking = find_leaks(documents, benchmark, id_column, text_column).select(F.col("doc_id").alias(id_column)).distinct()
    return documents.join(leaking, id_column, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``benchmark`` table."""
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items held by the documents of the ``documents`` table."""
    return find_leaks(read_documents(spark, tables_dir), read_benchmark(spark, tables_dir))
