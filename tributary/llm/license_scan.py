"""Licence notices and texts in documents, by similarity to licence templates.

Texts are compared as word bigrams of their normalised form, so that line
breaks, comment signs and case don't matter. At every place of a document a
window as long as the template is held against it. The similarity is the Dice
coefficient 2*|A and B| / (|A| + |B|), so a window must hold two thirds of a
template's bigrams to reach the usual least of 0.8. That bounds the work twice:

1. A text is only taken apart if it has one of the words that no similar
   window can lack.
2. Bigrams that a template shares are counted in overlapping stretches of the
   document; only stretches with enough of them are compared.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.frames import ids_and_texts, once, read_documents
from tributary.llm.license_templates import TEMPLATES

LEAST_SIMILARITY = 0.8
#: Words of licences that many other texts use too. They only tell a licence where a template has too few others.
EVERYDAY = frozenset(
    "a all and any are as at be but by for free from in is it may not of on or other that the this to under use with "
    "without work you your action conditions connection copies copy documentation event following form general "
    "including international list must name notice particular permitted person persons project provided publish "
    "published purpose rights sell services shall source specific subject support terms version way".split())


def normalised(text: Column) -> Column:
    """Lower case, with every run of other characters than letters a-z and digits as one blank."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def bigrams(text: str) -> list[str]:
    """The word bigrams of ``text`` in their order, repeats included."""
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def least_shared(n_bigrams: int, least: float) -> float:
    """Bigrams that a window must share with a template of ``n_bigrams`` different ones."""
    return n_bigrams * least / (2 - least)


def telling_words(text: str, least: float = LEAST_SIMILARITY) -> set[str]:
    """Words of which each window similar to ``text`` has at least one: too many bigrams would be missing otherwise."""
    pairs = set(bigrams(text))
    missing, chosen = len(pairs) - least_shared(len(pairs), least), set()
    places = defaultdict(set)
    for pair in pairs:
        for word in pair.split():
            places[word].add(pair)
    covered: set[str] = set()
    while len(covered) <= missing:
        word = max(places.keys() - chosen, key=lambda w: (w not in EVERYDAY and len(w) > 1, len(places[w] - covered), len(w), w))
        chosen.add(word)
        covered |= places[word]
    return chosen


def template_table(spark: SparkSession, templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """One row per template and different bigram, with the numbers of bigrams (``width``) and different ones (``n_bigrams``)."""
    rows = []
    for number, (license_id, text) in enumerate(templates):
        pairs = bigrams(text)
        rows.append(F.struct(
            F.lit(number).alias("template"), F.lit(license_id).alias("license"), F.lit(len(pairs)).alias("width"),
            F.lit(len(set(pairs))).alias("n_bigrams"), F.array(*map(F.lit, Counter(pairs))).alias("bigrams")))
    return spark.range(1).select(F.inline(F.array(*rows))).select(
        "template", "license", "width", "n_bigrams", F.explode("bigrams").alias("bigram"))


def _best_windows(least: float) -> Column:
    """Windows of a stretch that are similar enough, from each shared bigram to the last one in reach."""

    def window(inside: Column) -> Column:
        first, last = F.get(inside, 0)["at"], F.element_at(inside, -1)["at"]
        shared = F.size(F.array_distinct(F.transform(inside, lambda hit: hit["bigram"])))
        others = last - first + 1 - F.size(inside)
        return F.struct((2 * shared / (F.col("n_bigrams") + shared + others)).alias("similarity"),
                        first.alias("start"), last.alias("end"))

    starts = F.filter("hits", lambda hit: hit["at"] < (F.col("stretch") + 1) * F.col("width"))
    windows = F.transform(starts, lambda start: once(F.filter(
        "hits", lambda hit: (hit["at"] >= start["at"]) & (hit["at"] < start["at"] + F.col("width"))), window))
    return F.filter(windows, lambda w: w["similarity"] >= least)


def find_licenses(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """One row per document and licence found in it: the best ``similarity`` and at how many places it stands.

    Where windows overlap, the most similar template counts, the longer one if
    two are equally similar, then the earlier one.

    Documents without a licence give no row, nor do null or empty texts. Rows
    that share an id count as one document, and equal texts among them once.
    Texts of any length are searched whole.
    """
    words = "|".join(sorted(set().union(*[telling_words(text, least) for _, text in templates])))
    pairs = once(F.split(normalised(F.col("text")), " "), lambda w: F.transform(
        F.slice(w, 1, F.size(w) - 1), lambda word, i: F.concat(word, F.lit(" "), F.get(w, i + 1))))
    hits = (
        ids_and_texts(documents, id_column, text_column)
        .where(F.lower("text").rlike(rf"(?<![a-z0-9])(?:{words})(?![a-z0-9])"))
        .select("doc_id", F.xxhash64("text").alias("content"), F.posexplode(pairs).alias("at", "bigram"))
        .join(F.broadcast(template_table(documents.sparkSession, templates)), "bigram")
    )
    tile = F.floor(F.col("at") / F.col("width")).cast("int")
    similar = (
        hits.withColumn("stretch", F.explode(F.array(tile - 1, tile)))
        .groupBy("doc_id", "content", "template", "license", "width", "n_bigrams", "stretch")
        .agg(F.sort_array(F.collect_set(F.struct("at", "bigram"))).alias("hits"))
        .where(F.size("hits") >= least_shared(1, least) * F.col("n_bigrams") - 1e-9)
        .select("doc_id", "content", "template", "license", "n_bigrams", F.inline(_best_windows(least)))
    )
    in_order = Window.partitionBy("doc_id", "content").orderBy("start", "end", "template")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    return (
        similar.withColumn("apart", apart)
        .withColumn("place", F.sum("apart").over(in_order))
        .groupBy("doc_id", "content", "place")
        .agg(F.max(F.struct("similarity", "n_bigrams", (-F.col("template")).alias("order"), "license")).alias("best"))
        .groupBy("doc_id", F.col("best.license").alias("license"))
        .agg(F.max("best.similarity").alias("similarity"), F.count("*").alias("n_parts"))
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in the ``documents`` table."""
    return find_licenses(read_documents(spark, tables_dir))
