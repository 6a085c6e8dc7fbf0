"""Scoring texts with a log-bilinear language model.

The model gives each frequent word a vector for what it predicts and one for
being predicted; their product, plus a bias, scores a pair of neighbours. For
a context of one word, the counts of neighbouring pairs are all that training
needs to know of the corpus. Spark counts them over every training document,
and numpy fits the vectors to them by noise-contrastive estimation. One matrix
product then gives the normalised log-probabilities of all pairs at once.
Words outside the model's vocabulary share the probability of the class
"other" by their own counts, which are joined to them in Spark.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.frames import ids_and_texts, read_documents
from tributary.session import new_run_dir

FOLDS, HELD_OUT_FOLD = 7, 2
#: The end of a text counts as a word; no real word is empty.
END = b""
#: Words with vectors of their own. The next class is "other".
MODEL_WORDS = 1000
#: The most frequent words, whose counts every task holds. The counts of the rest are joined.
COMMON_WORDS = 100_000
VECTOR_LENGTH, NOISE_RATIO, TRAINING_STEPS, LEARNING_RATE = 24, 10, 150, 0.1
#: Distinct words a task gathers before it passes their counts on.
HELD_WORDS = 300_000


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: by the CRC-32 of its id as text. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT_FOLD


def tokens(text: str) -> list[bytes]:
    """Words of ``text`` in lower case (letters A-Z), then the end."""
    return [*text.encode().lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``) over all tokens of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(tokens(text.as_py()))
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, classes: dict[bytes, int]) -> np.ndarray:
    """How often each class follows each other one in ``texts``; a text starts after an end.

    The table has a fixed number of cells, so adding it up on the driver is bounded.
    """
    size, other = len(classes) + 1, len(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(size * size, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                ids = np.array([classes.get(t, other) for t in tokens(text.as_py())])
                before = np.concatenate([[classes.get(END, other)], ids[:-1]])
                found, n = np.unique(before * size + ids, return_counts=True)
                cells[found] += n
        at = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(cells[at])], ["cell", "n"])

    counts = np.zeros(size * size)
    rows = texts.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    table = rows.toArrow()
    counts[table["cell"].to_numpy()] = table["n"].to_numpy()
    return counts.reshape(size, size)


def train(pairs: np.ndarray, seed: int = 7) -> np.ndarray:
    """Fit the vectors to ``pairs`` and return the natural log-probability of each class after each.

    Every pair seen is to be told from NOISE_RATIO classes drawn by frequency;
    the gradient is taken over all pairs at once, by their counts.
    """
    size = len(pairs)
    rng = np.random.default_rng(seed)
    total = max(pairs.sum(), 1.0)
    noise = (pairs.sum(axis=0) + 1) / (total + size)
    seen = pairs / total
    drawn = NOISE_RATIO * seen.sum(axis=1, keepdims=True) * noise
    context, word = (rng.normal(0, 0.1, (size, VECTOR_LENGTH)) for _ in range(2))
    bias = np.log(noise)
    parameters = [context, word, bias]
    first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    shift = np.log(NOISE_RATIO * noise)
    for step in range(1, TRAINING_STEPS + 1):
        likely = 1 / (1 + np.exp(np.clip(shift - context @ word.T - bias, -30, 30)))
        slope = seen * (1 - likely) - drawn * likely
        scale = np.sqrt(seen.sum(axis=1, keepdims=True) + 1 / total)
        slope = slope / scale
        for k, gradient in enumerate((slope @ word, slope.T @ context, slope.sum(axis=0))):
            first[k] += 0.1 * (gradient - first[k])
            second[k] += 0.01 * (gradient ** 2 - second[k])
            rate = LEARNING_RATE * (1 - step / (TRAINING_STEPS + 1))
            parameters[k] += rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-9)
    scores = context @ word.T + bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def score_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: log10-probabilities under the word counts (``base_score``) and the model (``score``).

    The model learns from the documents that are not ``held_out``. Null and
    empty texts consist of their end. Rows that share an id are added up. If
    nothing is left to learn from, all words are equally unknown.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "word-counts")
    texts = ids_and_texts(documents, id_column, text_column)
    training = texts.where(~held_out())
    count_words(training).write.parquet(folder)
    counts = spark.read.parquet(folder)
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = {bytes(r["word"]): r["n"] for r in counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()}
    classes = {w: k for k, w in enumerate(list(common)[:MODEL_WORDS])}
    log_chance = (train(count_pairs(training, classes)) / np.log(10)).astype(np.float32)
    other, end = len(classes), classes.get(END, len(classes))
    n_other = n_tokens - sum(common[w] for w in classes)
    shared = np.log10(n_other + n_words - len(classes) + 1)
    facts = spark.sparkContext.broadcast(
        ({w: (classes.get(w, other), float(np.log10(n + 1))) for w, n in common.items()}, log_chance))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_chance = facts.value
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = tokens(text.as_py())
                found = list(map(known.get, words))
                rare = Counter(w for w, f in zip(words, found) if f is None)
                pairs = np.array([(other, 0.0) if f is None else f for f in found])
                ids = pairs[:, 0].astype(np.int64)
                base = float(pairs[:, 1].sum())
                model = float(log_chance[np.concatenate([[end], ids[:-1]]), ids].sum(dtype=np.float64))
                outside = ids == other
                model += float(pairs[outside, 1].sum()) - shared * int(outside.sum())
                # A blank in front: no word looks like it, and documents spread as words do.
                rows.append((doc_id, b" %d" % len(rows) + words[0], 0, len(words), len(words) - rare.total(), base, model))
                rows += [(doc_id, w, n, 0, 0, 0.0, 0.0) for w, n in rare.items()]
            columns = list(zip(*rows)) or [()] * 7
            types = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "word", "times", "n_tokens", "n_known", "base", "model"])

    scored = texts.mapInArrow(
        score, "doc_id long, word binary, times long, n_tokens long, n_known long, base double, model double")
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)
    return (
        scored.join(counts, "word", "left")
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"),
             F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
             F.sum(F.col("base") + rare).alias("base"), F.sum(F.col("model") + rare).alias("score"))
        .select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
                (F.col("base") - F.col("n_tokens") * float(np.log10(n_tokens + n_words + 1))).alias("base_score"), "score")
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of the ``documents`` table."""
    return score_texts(read_documents(spark, tables_dir))
