"""A quality classifier trained by two views that teach each other.

One logistic model sees only the text (words, pairs of neighbouring words,
shapes of words, variety, repetition), the other only the metadata of the page (source, language, length). Starting
from labelled documents, each labels those of a pool of unlabelled ones that
it is surest of, for the other to learn from; then both learn anew. Held-back
labels calibrate each view and weigh the two. Models are fitted on a sample of
fixed size on the driver; all documents are scored in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.frames import read_documents
from tributary.llm.word_memo import PieceMemo
from tributary.sources.tables import table_path

#: Documents that models are fitted on: at most so many labelled ones and so many without label.
LABELLED_SAMPLE, POOL_SAMPLE = 8_000, 8_000
ROUNDS = 3
#: Rows that a step of fitting looks at; the steps take all rows in turn.
BATCH_ROWS = 1000
#: Share of the pool that a view labels for the other in each round, if at least SURE of it.
TAUGHT_SHARE, SURE = 0.1, 0.9
#: Columns of each view; the first DENSE are measures, the others are shared out by hash.
WIDTH = 1 << 18
DENSE = 6
#: One value of a row that is zero elsewhere.
CELL = np.dtype([("at", "<i4"), ("value", "<f4")])

#: Letters and digits give way to their kind; everything else stands for itself.
SHAPES = bytes(97 if 97 <= b <= 122 or b >= 128 else 65 if 65 <= b <= 90 else 48 if 48 <= b <= 57 else b
               for b in range(256))


#: Upper-case letters are gone when this applies; what is neither letter nor digit parts words.
WORD_BYTES = bytes(b if 97 <= b <= 122 or b >= 128 or 48 <= b <= 57 else 32 for b in range(256))


@lru_cache(maxsize=1)
def _hashes() -> PieceMemo:
    return PieceMemo(crc32)


def _shares(codes: np.ndarray) -> np.ndarray:
    """The square root of each code's share, at the code's column."""
    at, count = np.unique(DENSE + codes % (WIDTH - DENSE), return_counts=True)
    cells = np.empty(len(at), CELL)
    cells["at"], cells["value"] = at, np.sqrt(count / max(len(codes), 1))
    return cells


def text_features(text: str) -> np.ndarray:
    """Shares of words, word pairs and word shapes, and measures of length, variety and case."""
    data = text.encode()
    pieces = data.split()
    if not pieces:
        return np.zeros(0, CELL)
    n, shape = len(pieces), data.translate(SHAPES)
    letters = shape.count(b"a") + shape.count(b"A")
    measures = np.empty(DENSE, CELL)
    measures["at"] = np.arange(DENSE)
    measures["value"] = (1, log(n) / 10, log(len(set(pieces))) / log(n + 1), letters / len(data),
                         shape.count(b"A") / len(data), len(data) / n / 20)
    shapes = np.array(_hashes().look_up(shape.split()), np.int64)
    words = np.array(_hashes().look_up(text.lower().encode().translate(WORD_BYTES).split()), np.int64)
    # Factors keep equal bytes apart that stand for a shape, a word or a pair.
    return np.concatenate([measures, _shares(shapes * 5 + 1), _shares(words), _shares(words[:-1] * 3 + words[1:] * 7 + 2)])


def metadata_features(source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """One column each for source, language and order of magnitude of the length."""
    facts = (f"source {source}", f"lang {lang}", f"length {int(n_chars or 0).bit_length()}")
    at = {0, *[DENSE + crc32(fact.encode()) % (WIDTH - DENSE) for fact in facts]}
    return np.array([(k, 1) for k in sorted(at)], CELL)


class SparseRows:
    """A matrix from the cells of each row, with ``columns`` (sorted) or all WIDTH; it multiplies vectors from both sides."""

    __array_ufunc__ = None

    def __init__(self, rows: list[np.ndarray], columns: np.ndarray | None = None):
        self.rows, self.columns = rows, columns
        self.shape = len(rows), WIDTH if columns is None else len(columns)
        cells = np.concatenate([np.zeros(0, CELL), *rows])
        self.at = cells["at"].copy() if columns is None else np.searchsorted(columns, cells["at"]).astype(np.int32)
        self.value = cells["value"].copy()
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows])

    def __getitem__(self, some: slice) -> SparseRows:
        return SparseRows(self.rows[some], self.columns)

    def __matmul__(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.at], self.shape[0])

    def __rmatmul__(self, factors: np.ndarray) -> np.ndarray:
        return np.bincount(self.at, self.value * factors[self.row], self.shape[1]).astype(np.float32)


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_logistic(rows: np.ndarray | SparseRows, good: np.ndarray, decay: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of a logistic model; without examples of both kinds only the first column's, for their balance."""
    weights = np.zeros(rows.shape[1], np.float32)
    balance = log((good.sum() + 1) / (len(good) - good.sum() + 1))
    if not 0 < good.sum() < len(good):
        weights[0] = balance
        return weights
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    turns = max(len(good) // BATCH_ROWS, 1)
    parts = [(rows[k::turns], good[k::turns]) for k in range(turns)]
    for step in range(1, steps + 1):
        rows, good = parts[step % turns]
        slope = (_chance(rows @ weights) - good).astype(np.float32) @ rows / len(good) + decay * weights
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        weights -= 0.1 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights


def fit_view(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Weights of all columns; those that no row uses stay zero and take no part in fitting."""
    used = np.unique(np.concatenate([[0], *[r["at"] for r in rows]]))
    weights = np.zeros(WIDTH, np.float32)
    weights[used] = fit_logistic(SparseRows(rows, used), good)
    return weights


@dataclass(frozen=True)
class Views:
    """Weights of both views, and how their calibrated odds combine."""

    text: np.ndarray
    metadata: np.ndarray
    blend: np.ndarray

    def score(self, text_rows: SparseRows, metadata_rows: SparseRows) -> np.ndarray:
        odds = np.stack([np.ones(text_rows.shape[0]), text_rows @ self.text, metadata_rows @ self.metadata], axis=1)
        return _chance(np.clip(odds, -20, 20) @ self.blend)


def co_train(views: list[list[np.ndarray]], good: np.ndarray, pool: list[list[np.ndarray]]) -> Views:
    """Fit both views on the cells of labelled rows and of a pool that they label for each other."""
    held = np.random.default_rng(3).permutation(len(good)) % 4 == 3
    learnt = np.flatnonzero(~held)
    taught: list[list[tuple[np.ndarray, np.ndarray]]] = [[], []]
    weights: list[np.ndarray] = []
    for turn in range(ROUNDS + 1):
        weights = [fit_view([*[views[v][k] for k in learnt], *[pool[v][k] for at, _ in taught[v] for k in at]],
                            np.concatenate([good[~held], *[label for _, label in taught[v]]])) for v in (0, 1)]
        if turn == ROUNDS or not len(pool[0]):
            break
        lessons = []
        for v in (0, 1):
            chance = _chance(SparseRows(pool[v]) @ weights[v])
            order = np.argsort(np.abs(chance - 0.5), kind="stable")[::-1][:int(TAUGHT_SHARE * (turn + 1) * len(chance))]
            sure = order[np.abs(chance[order] - 0.5) >= SURE - 0.5]
            lessons.append((sure, (chance[sure] > 0.5).astype(np.float64)))
        taught = [[lessons[1]], [lessons[0]]]
    odds = np.stack([np.ones(len(good)), *[np.clip(SparseRows(views[v]) @ weights[v], -20, 20) for v in (0, 1)]], axis=1)
    return Views(*weights, fit_logistic(odds[held].astype(np.float32), good[held], decay=1e-3))


def _features(batch: pa.RecordBatch) -> tuple[list[np.ndarray], list[np.ndarray]]:
    facts = zip(*[batch.column(c).to_pylist() for c in ("source", "lang", "n_chars")])
    return [text_features(t.as_py()) for t in batch.column("text")], [metadata_features(*page) for page in facts]


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            text, metadata = (pa.array([r.tobytes() for r in rows], pa.binary()) for rows in _features(part))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("good"), text, metadata],
                                             ["doc_id", "good", "text", "metadata"])


def _pages(documents: DataFrame) -> DataFrame:
    """The columns both views look at; a missing metadata column counts as null."""
    column = lambda name, kind: (F.col(name) if name in documents.columns else F.lit(None)).cast(kind).alias(name)
    return documents.select(column("doc_id", "long"), F.coalesce(column("text", "string"), F.lit("")).alias("text"),
                            column("source", "string"), column("lang", "string"), column("n_chars", "long"))


def train_views(documents: DataFrame, labels: DataFrame) -> Views:
    """Co-train on a sample of the labelled documents and of the others; samples follow the hash of the id.

    Documents labelled toxic are examples of bad ones, whatever their quality.
    """
    toxic = F.max("toxic") > 0 if "toxic" in labels.columns else F.lit(False)
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.when(toxic, 0).otherwise(F.max("quality")).cast("double").alias("good")).where("good is not null")
    pages = _pages(documents)
    ids = pages.select("doc_id").where("doc_id is not null")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_SAMPLE)
    others = ids.join(known, "doc_id", "left_anti").orderBy(F.xxhash64("doc_id"), "doc_id").limit(POOL_SAMPLE)
    sample = chosen.unionByName(others.withColumn("good", F.lit(None).cast("double")))
    rows = pages.join(F.broadcast(sample), "doc_id").select(*pages.columns, "good").mapInArrow(
        _sample_features, "doc_id long, good double, text binary, metadata binary").toArrow().sort_by("doc_id")
    good = rows["good"].to_numpy()
    views = [[np.frombuffer(cells.as_buffer(), CELL) for cells in rows[v]] for v in ("text", "metadata")]
    labelled = ~np.isnan(good)
    known_rows, other_rows = np.flatnonzero(labelled), np.flatnonzero(~labelled)
    return co_train([[v[k] for k in known_rows] for v in views], good[labelled], [[v[k] for k in other_rows] for v in views])


def classify_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: the chance that it is good and not toxic, and ``kept`` if that is at least one half.

    ``documents`` has ``doc_id`` and ``text`` and may have ``source``, ``lang``
    and ``n_chars``. Null texts count as empty. Without labels of both kinds
    all documents get the same score. Each row is scored for itself.
    """
    views = train_views(documents, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                chance = views.score(*map(SparseRows, _features(part))).astype(np.float64)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(chance), pa.array(chance >= 0.5)],
                                                 ["doc_id", "score", "kept"])

    return _pages(documents).mapInArrow(score, "doc_id long, score double, kept boolean")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every document of the ``documents`` table, learning from the ``labels`` table."""
    return classify_documents(read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "labels")))
