"""Token ids of a corpus in compressed, checksummed blocks, written and read with Spark.

Documents are put in ascending order of id by range partitions. Each task
encodes its texts and packs whole documents into blocks of about BLOCK_IDS
ids; a block also lists its documents and their lengths, so it can be read
alone. Blocks are rows of a Parquet table in shared storage: (``part``,
``block``, ``n_ids``, ``documents``, ``payload``), in order of part and block.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.frames import ids_and_texts, read_documents
from tributary.llm.token_coder import decode_block, encode_block
from tributary.llm.word_memo import PLAIN_WORD, PieceMemo, WordIds, load_tokenizer
from tributary.session import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_IDS = 1_000_000
#: Bytes of text that are encoded together.
SLICE_BYTES = 48_000_000

#: White space as the tokenizer sees it. Its tokens may begin with white space but never run into any.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: It also parts letters from stops, so a word is one piece whether or not stops follow it.
PIECE = re.compile(f" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[.,]*(?:[{SPACE}]|\\Z))|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Bytes that are no white space and neither begin nor end any beyond ASCII.
SOLID = np.array([b > 32 and b != 127 and b < 128 or 0xC3 <= b < 0xE0 or 0xE4 <= b < 0xF5 for b in range(256)])

BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()),
                   ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())])
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

_memos: dict[str, PieceMemo] = {}


def _memo(path: str) -> PieceMemo:
    """Ids of segments and their pieces as packed 32-bit integers; one memo per Python worker."""
    if path not in _memos:
        ids_of = WordIds(path, lower_case=False)

        def encode(segment: str) -> bytes:
            if not PLAIN_WORD.fullmatch(segment):
                pieces = PIECE.findall(segment)
                if len(pieces) > 1:
                    return b"".join(memo.look_up(pieces))
            return array("I", ids_of(segment)).tobytes()

        _memos[path] = memo = PieceMemo(encode)
    return _memos[path]


def _segments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """``texts`` cut before single blanks, with equal segments found by Arrow, and the number of segments of each text.

    A cut needs a byte on both sides that cannot belong to other white space, so it never parts a token.
    """
    texts = texts.cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    body = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:edges[-1]]
    cut = np.zeros(len(body) + 1, bool)
    if len(body) > 2:
        solid = SOLID[body]
        cut[1:-2] = (body[1:-1] == 32) & solid[:-2] & solid[2:]
    cut[:edges[0]] = False
    cut[edges[:-1][np.diff(edges) > 0]] = True
    places = np.flatnonzero(cut[:-1])
    offsets = np.append(places, edges[-1]).astype(np.int64)
    pieces = pa.Array.from_buffers(
        pa.large_string(), len(places), [None, pa.py_buffer(offsets), texts.buffers()[2] or pa.py_buffer(b"")])
    return pieces.dictionary_encode(), np.diff(np.searchsorted(places, edges))


def _ids_of_texts(texts: pa.Array, memo: PieceMemo) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` one after the other, each ended by END_ID, and how many each text has."""
    segments, counts = _segments(texts)
    made = memo.look_up(segments.dictionary.to_pylist())
    made.append(np.array([END_ID], "<u4").tobytes())
    sizes = np.fromiter(map(len, made), np.int64, len(made)) // 4
    flat, starts = np.frombuffer(b"".join(made), "<u4"), np.cumsum(sizes) - sizes
    ends = np.cumsum(counts)
    order = np.insert(segments.indices.to_numpy().astype(np.int64), ends, len(made) - 1)
    width = sizes[order]
    after = np.cumsum(width)
    ids = flat[np.arange(after[-1]) + np.repeat(starts[order] - (after - width), width)]
    return ids, np.diff(after[ends + np.arange(len(ends))], prepend=0)


def _in_bytes(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that the texts of a piece exceed ``most`` bytes by one text at most."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
        edges = np.flatnonzero(np.diff(size // most)) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def _write_blocks(path: str, block_ids: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, part, number = _memo(path), TaskContext.get().partitionId(), 0
        vocabulary = load_tokenizer(path).get_vocab_size()
        held, doc_ids, lengths, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = {"part": part, "block": number, "n_ids": len(ids), "doc_ids": doc_ids, "lengths": lengths,
                   "payload": encode_block(ids, vocabulary)}
            return pa.RecordBatch.from_pylist([row], schema=BLOCK)

        for batch in _in_bytes(batches):
            ids, counts = _ids_of_texts(batch.column("text"), memo)
            at = 0
            for doc_id, count in zip(batch.column("doc_id").to_pylist(), counts.tolist()):
                held.append(ids[at:at + count])
                at += count
                doc_ids.append(doc_id)
                lengths.append(count)
                size += count
                if size >= block_ids:
                    yield block()
                    number += 1
                    held, doc_ids, lengths, size = [], [], [], 0
        if held:
            yield block()

    return write


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, id_column: str = "doc_id",
                      text_column: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode all texts and write their ids to the new folder ``folder``, by ascending id.

    Every document ends with END_ID; null and empty texts hold nothing else.
    Null ids come first. Rows that share an id follow one another.
    """
    ordered = ids_and_texts(documents, id_column, text_column).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = ordered.mapInArrow(
        _write_blocks(tokenizer_path, block_ids),
        "part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, payload binary")
    blocks.write.option("compression", "none").parquet(folder)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_block(row["payload"]).astype("<u4")
            ends = np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())], schema=DOCUMENT)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of ``folder``: where its ids start, how many they are, and their CRC-32.

    A damaged block raises an error when it is read.
    """
    blocks = spark.read.parquet(folder)
    sizes = blocks.select("part", "block", "n_ids")
    # One row per file part is all that meets in a single task.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts = parts.select("part", before.alias("part_start"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = sizes.select("part", "block", within.alias("block_start")).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("block_start")).alias("start"))
    return blocks.join(starts, ["part", "block"]).select("start", "doc_ids", "lengths", "payload").mapInArrow(
        _read_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of the ``documents`` table to token files and list what they hold, read back.

    ``tokenizer_dir`` defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = new_run_dir(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), path, folder)
    return read_token_files(spark, folder)
