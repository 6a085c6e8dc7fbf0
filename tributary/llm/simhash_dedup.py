"""Near-duplicates by SimHash fingerprints.

Fingerprints within ``distance`` bits are found with the Gray-order index.
To share the work out, the 64 bits are cut into distance + 2 blocks: two near
fingerprints agree in at least two whole blocks, so each distinct fingerprint
goes to one group per pair of blocks and only meets those that agree there.
Copies share a fingerprint, which is indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.frames import ids_and_texts, read_documents
from tributary.llm.gray_index import gray_rank, group_roots
from tributary.session import new_run_dir

SHINGLE_WORDS = 3
DISTANCE = 2
#: Documents with one fingerprint that may meet in one task to learn their group.
MANY_COPIES = 10_000
HASH_SEED = 42


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``: a bit is 1 if it is 1 in more than half of their XXH64 hashes."""
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*[words[k:] for k in range(shingle_words)]) if len(words) >= shingle_words else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start:start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(``doc_id``, ``code``): the fingerprint of every row, as a signed 64-bit number."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(codes, np.uint64).view(np.int64))], ["doc_id", "code"])

    return ids_and_texts(documents, id_column, text_column).mapInArrow(compute, "doc_id long, code long")


def _block_masks(distance: int) -> list[int]:
    """One mask for each pair of the distance + 2 blocks that the 64 bits are cut into."""
    edges = [64 * k // (distance + 2) for k in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_links(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct fingerprints (``code``, ``first_id``) within ``distance`` bits."""
    masks = np.array(_block_masks(distance), np.uint64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)

        def links(rows: np.ndarray) -> pa.RecordBatch:
            table, ids, code = rows[0], rows[1], rows[2].view(np.uint64)
            key = code & masks[table]
            order = np.lexsort((gray_rank(code), key, table))
            table, ids, code, key = table[order], ids[order], code[order], key[order]
            fresh = np.ones(len(ids), bool)
            fresh[1:] = (table[1:] != table[:-1]) | (key[1:] != key[:-1])
            root = group_roots(code, np.cumsum(fresh), ids, distance) if len(ids) else ids
            linked = root != ids
            return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(root[linked])], ["a", "b"])

        for batch in batches:
            new = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                            for c in ("mask", "first_id", "code")])
            held = np.concatenate([held, new], axis=1)
            if not held.shape[1]:
                continue
            # Rows come sorted by group: all but the last group are complete.
            key = held[2].view(np.uint64) & masks[held[0]]
            last = (held[0] == held[0][-1]) & (key == key[-1])
            yield links(np.ascontiguousarray(held[:, ~last]))
            held = np.ascontiguousarray(held[:, last])
        yield links(held)

    keys = F.array(*[F.struct(F.lit(k).alias("mask"), F.col("code").bitwiseAND(int(m)).alias("key"))
                     for k, m in enumerate(masks.view(np.int64))])
    spread = codes.select("code", "first_id", F.inline(keys))
    return (spread.repartition("mask", "key").sortWithinPartitions("mask", "key")
            .select("mask", "first_id", "code").mapInArrow(search, "a long, b long"))


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row per document: its ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Fingerprints link if at most ``distance`` bits differ. Null and empty
    texts have fingerprint zero and are linked like any other. Rows without
    an id are linked to others but never name a component.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "fingerprints")
    fingerprints(documents, id_column, text_column, shingle_words).write.parquet(f"{folder}/documents")
    hashed = spark.read.parquet(f"{folder}/documents")
    codes = hashed.groupBy("code").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    found = connected_components(near_links(codes.where("first_id is not null"), distance))
    codes.join(found, codes["first_id"] == found["node"], "left").select(
        "code", "copies", F.coalesce("component", "first_id").alias("component_id")).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    # Frequent fingerprints number at most one in MANY_COPIES rows, so each task can hold them all.
    frequent = F.broadcast(groups.where(F.col("copies") > MANY_COPIES))
    others = groups.where(F.col("copies") <= MANY_COPIES)
    joined = hashed.join(frequent, "code").union(hashed.join(frequent, "code", "left_anti").join(others, "code"))
    return joined.select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose id names its group of near-duplicates, columns unchanged; rows without id stay."""
    grouped = near_duplicates(documents, id_column, text_column)
    extra = grouped.where("doc_id <> component_id").select(F.col("doc_id").alias(id_column)).distinct()
    return documents.join(extra, id_column, "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near-duplicates of the whole ``documents`` table."""
    return near_duplicates(read_documents(spark, tables_dir))
