"""Near-duplicates by the Jaccard similarity of word shingles: MinHash bands, odd sketches, exact sets.

1. Documents with equal sets form a class. Only classes are compared.
2. Classes that agree in a band of MinHash values meet. Their odd sketches
   tell which can be near, and the groups these form are families: every link
   lies within one.
3. The members of a family are compared by their full sets.

Groups of any size are cut into blocks, and each two blocks meet in a task of
bounded memory. A task reports a tree of links, not all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.frames import ids_and_texts, in_slices, read_documents, whole_groups
from tributary.llm.odd_sketches import (
    band_keys, common_counts, may_be_near, odd_sketch, set_code, shingle_set,
)
from tributary.session import new_run_dir

SHINGLE_WORDS = 5
#: Least similarity of a link, in percent.
PERCENT = 85
SKETCH_BLOCK, TEXT_BLOCK = 1024, 256


def signatures(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Size, hash, band keys and odd sketch of the shingle set of each (``doc_id``, ``text``)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            sets = [shingle_set(t.as_py(), shingle_words) for t in batch.column("text")]
            sketches = [odd_sketch(s) for s in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_code(s) for s in sets], pa.int64()),
                pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                pa.array([n for n, _ in sketches], pa.int64()), pa.array([bits for _, bits in sketches], pa.binary()),
            ], ["doc_id", "n_shingles", "code", "bands", "samples", "sketch"])

    return documents.mapInArrow(
        sign, "doc_id long, n_shingles long, code long, bands array<long>, samples long, sketch binary")


def in_blocks(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Groups of ``rows`` with several ``code`` values, each row once per pair of blocks that it takes part in.

    ``meeting`` names the group and the pair. Groups of at most ``size`` rows are one block.
    """
    counted = rows.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy(key))).where("count > 1")
    blocks = F.ceil(F.col("count") / size)
    own = F.pmod(F.xxhash64("code"), blocks)
    met = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    return counted.withColumn("own", own).withColumn("other", met).withColumn(
        "meeting", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))).drop("count", "own", "other")


def tree_of_links(codes: np.ndarray, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    """Links (``a``, ``b``) that connect ``codes`` just as the pairs of positions (i, j) do."""
    label = np.arange(len(codes))
    while True:
        before = label.copy()
        np.minimum.at(label, i, label[j])
        np.minimum.at(label, j, label[i])
        label = label[label]
        if (label == before).all():
            break
    linked = codes[label] != codes
    return pa.RecordBatch.from_arrays([pa.array(codes[linked]), pa.array(codes[label[linked]])], ["a", "b"])


def _meetings(rows: DataFrame, compare: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> DataFrame:
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(in_slices(batches), "meeting"):
            yield from compare(batch)

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(links, "a long, b long")


def likely_links(classes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links between classes that share a band and whose odd sketches allow the wanted similarity."""

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        meeting, codes, sizes, samples = (
            batch.column(c).to_numpy() for c in ("meeting", "code", "n_shingles", "samples"))
        sketches = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(len(codes), -1)
        found = []
        here = np.arange(len(codes))
        for step in range(1, len(codes)):
            here = here[here + step < len(codes)]
            here = here[meeting[here] == meeting[here + step]]
            if not len(here):
                break
            i, j = here, here + step
            alike = 100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j])
            i, j = i[alike], j[alike]
            apart = np.bitwise_count(sketches[i] ^ sketches[j]).sum(axis=1, dtype=np.int64)
            near = may_be_near(apart, samples[i] + samples[j], sizes[i] + sizes[j], percent / 100)
            found.append((i[near], j[near]))
        if found:
            yield tree_of_links(codes, *map(np.concatenate, zip(*found)))

    keys = classes.select("code", F.explode("bands").alias("band"))
    sketched = in_blocks(keys, "band", SKETCH_BLOCK).select("code", "meeting").join(
        classes.select("code", "n_shingles", "samples", "sketch"), "code")
    return _meetings(sketched, compare)


def exact_links(families: DataFrame, documents: DataFrame, percent: int = PERCENT,
                shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Links between members (``code``, ``first_id``) of one ``family`` by their full shingle sets."""

    def compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        meeting, codes = batch.column("meeting").to_numpy(), batch.column("code").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(meeting)) + 1).tolist(), len(meeting)]
        for a, b in zip(edges, edges[1:]):
            sets = {}
            for code, text in zip(codes[a:b].tolist(), batch.column("text").slice(a, b - a)):
                if code not in sets:
                    shingles = shingle_set(text.as_py(), shingle_words)
                    if set_code(shingles) == code:
                        sets[code] = shingles
            if len(sets) > 1:
                common = common_counts(list(sets.values()))
                sizes = np.array([len(s) for s in sets.values()])
                i, j = np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1))
                yield tree_of_links(np.array(list(sets)), i, j)

    members = in_blocks(families, "family", TEXT_BLOCK)
    return _meetings(members.join(documents, members["first_id"] == documents["doc_id"]).select(
        "meeting", "code", "text"), compare)


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``.

    Documents link if they share at least ``percent`` of their distinct
    shingles. A text of fewer words is one shingle. Null and empty texts have
    none and are linked with nothing. Repeated rows get equal results. Rows
    without an id are linked through their copies only, never name a component
    and are kept. A very long text counts as a whole; a task holds the sets of
    at most two blocks.
    """
    spark = documents.sparkSession
    texts = ids_and_texts(documents, id_column, text_column)
    folder = new_run_dir(spark, "shingle-sets")
    signatures(texts, shingle_words).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    filled = signed.where("n_shingles > 0")
    filled.where("doc_id is not null").groupBy("code").agg(
        F.min("doc_id").alias("first_id"),
        *[F.any_value(c).alias(c) for c in ("n_shingles", "bands", "samples", "sketch")],
    ).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    families = connected_components(likely_links(classes, percent)).select(
        F.col("node").alias("code"), F.col("component").alias("family"))
    families = families.join(classes.select("code", "first_id"), "code")
    found = connected_components(exact_links(families, texts, percent, shingle_words)).withColumnRenamed("node", "code")
    grouped = classes.select("code", "first_id").join(found, "code", "left").withColumn(
        "component", F.coalesce("component", "code"))
    named = grouped.join(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "component")
    linked = filled.select("doc_id", "n_shingles", "code").join(named.select("code", "component_id"), "code", "left")
    bare = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.select("doc_id", "n_shingles", "component_id").union(bare).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents of the whole ``documents`` table that share most of their word shingles."""
    return near_duplicates(read_documents(spark, tables_dir))
