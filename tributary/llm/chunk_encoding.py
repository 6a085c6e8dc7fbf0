"""BPE encoding with reuse of content-defined chunks.

A rolling hash over the last characters decides where a chunk ends, so a
passage that many texts share gives the same chunks in all of them, wherever
it stands. A chunk seen before is not encoded again. A chunk may end inside a
word; what stands around the joint is encoded anew, from the last white space
before it to the first after it. Beyond those the tokens agree exactly,
because no token of this tokenizer reaches across white space.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tributary.llm.frames import ids_and_texts, in_slices, read_documents
from tributary.llm.word_memo import PieceMemo, WordIds

TOKENIZER_FILE = "word_bpe_49k.json"
#: A chunk ends where the rolling hash of this many characters falls in one of CHUNK_LENGTH classes.
WINDOW = 8
CHUNK_LENGTH = 128
MEMO_CHUNKS = 50_000
#: Documents whose ids and decoded texts a task holds at once.
BATCH_ROWS = 200
MULTIPLIER = np.uint32(0x9E3779B1)

RESULT = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.string()), ("decoded", pa.string())])
DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()),
                     ("decoded_sha256", pa.string())])


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end, by its content alone; the last end is its length."""
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    power, width = MULTIPLIER, 1
    with np.errstate(over="ignore"):
        rolled = (codes + np.uint32(1)) * MULTIPLIER
        while width < WINDOW and len(rolled) > width:
            rolled = rolled[:-width] * power + rolled[width:]
            power, width = power * power, 2 * width
        ends = np.flatnonzero((rolled >> np.uint32(8)) % np.uint32(CHUNK_LENGTH) == 0) + width
    found = ends.tolist()
    return found if found and found[-1] == len(data) else [*found, len(data)]


class ChunkEncoder:
    """Encodes and decodes UTF-8 texts; an encoding is (number of tokens, ids as text, decoded text).

    Words and chunks are remembered as packed ids alone. Both texts are written from the ids of a whole document.
    """

    def __init__(self, tokenizer_path: str):
        self.ids_of = WordIds(tokenizer_path, lower_case=True)
        tokenizer = self.ids_of.tokenizer
        size = tokenizer.get_vocab_size()
        self.kind = np.min_scalar_type(size)
        self.numbers = [str(i) for i in range(size)]
        self.decoded = [tokenizer.decode([i], skip_special_tokens=False) for i in range(size)]
        self.words = PieceMemo(self.encode_word)
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes]] = {}
        self.met = np.zeros(1 << 22, bool)

    def encode_word(self, word: bytes) -> bytes:
        return np.array(self.ids_of(word.decode()), self.kind).tobytes()

    def encode_chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes]:
        """The word parts at both ends of a chunk with white space, and the ids of what lies between."""
        known = self.chunks.get(chunk)
        if known:
            return known
        words = chunk.split()
        head = b"" if chunk[:1].isspace() else words.pop(0)
        tail = words.pop() if words and not chunk[-1:].isspace() else b""
        made = head, tail, b"".join(self.words.look_up(words))
        place = hash(chunk) & (len(self.met) - 1)
        if self.met[place]:
            if len(self.chunks) >= MEMO_CHUNKS:
                self.chunks.clear()
            self.chunks[chunk] = made
        self.met[place] = True
        return made

    def encode(self, text: str) -> tuple[int, str, str]:
        data = text.encode()
        parts, open_word, start = [], [], 0
        for end in chunk_ends(data):
            chunk = data[start:end]
            start = end
            if len(chunk.split(None, 1)) < 2 and not (chunk[:1].isspace() or chunk[-1:].isspace()):
                open_word.append(chunk)  # no white space yet: the joint reaches further
                continue
            head, tail, middle = self.encode_chunk(chunk)
            joint = b"".join([*open_word, head])
            if joint:
                parts.append(self.words[joint])
            parts.append(middle)
            open_word = [tail]
        joint = b"".join(open_word)
        if joint:
            parts.append(self.words[joint])
        ids = np.frombuffer(b"".join(parts), self.kind).tolist()
        return len(ids), " ".join(map(self.numbers.__getitem__, ids)), " ".join(map(self.decoded.__getitem__, ids))


_encoders: dict[str, ChunkEncoder] = {}


def _encoder(path: str) -> ChunkEncoder:
    """One encoder per Python worker, so later tasks find its memos filled."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def _encode_batches(path: str, digests: bool):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in in_slices(batches, BATCH_ROWS):
            rows = []
            for text in batch.column("text"):
                n, ids, decoded = encoder.encode(text.as_py())
                rows.append((n, digest(ids), digest(decoded)) if digests else (n, ids, decoded))
            columns = list(zip(*rows)) or [(), (), ()]
            schema = DIGESTS if digests else RESULT
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, f.type) for c, f in zip(columns, list(schema)[1:])]], schema=schema)

    return encode


def encode_documents(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                     text_column: str = "text", digests: bool = False) -> DataFrame:
    """One row per document: its number of tokens, its ids parted by blanks, and the text decoded from them.

    With ``digests``, SHA-256 digests stand in place of ids and decoded text.
    Null and empty texts have no tokens. Each row is encoded for itself.
    """
    kind = ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" if digests
            else "doc_id long, n_tokens long, ids string, decoded string")
    return ids_and_texts(documents, id_column, text_column).mapInArrow(_encode_batches(tokenizer_path, digests), kind)


def document_encodings(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document of the ``documents`` table; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_documents(read_documents(spark, tables_dir), path, digests=True)
