"""Quality rules: one table of thresholds over measures of a text.

Measures are column expressions (word and line arrays, built-in functions),
so the whole decision is a projection over the scan: no shuffle, no Python in
the tasks. ``RULES`` is the table; each row names a measure and the range a
text of running prose stays in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.frames import WORD_GAP, once, read_documents

#: Frequent function words of English, German, French and Spanish, which often stand in one text.
WESTERN_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "das dem den der die ein eine für im ist mit nicht und von zu "
    "dans de des du est et la le les pas pour que un une "
    "con del el en las los no para por se y"
).split()
#: Frequent function words by language code.
STOP_WORDS = {
    **dict.fromkeys(("en", "de", "fr", "es"), WESTERN_WORDS),
    "ar": "أن إلى التي الذي على عن في كان لا ما من هذا هذه هو و".split(),
    "cs": "a do je na o se s to v z za že".split(),
    "el": "από για δεν είναι η θα και με να ο οι που σε στην στο τα την της το του των".split(),
    "it": "che con da del della di e gli i il in la le non per si sono un una è".split(),
    "nl": "dat de die een en het in is met niet op te van voor zijn".split(),
    "pl": "do i jest na nie o od po się to w z za że".split(),
    "pt": "a as com da de do e em não o os para por que se um uma é".split(),
    "ru": "а в для и из к как на не но о он от по с что это я".split(),
    "sv": "att av de den det en ett för i inte med och på som till är".split(),
    "tr": "bir bu da daha de değil gibi için ile olarak ve çok".split(),
}

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class Rule:
    """A measure, or its ratio to the measure ``per``, and the range it must stay in."""

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("mean_word_length", "word_chars", per="n_words", least=2.0, most=20.0),
    Rule("symbols_per_word", "n_symbols", per="n_words", most=0.1),
    Rule("exclamations_per_word", "n_exclamations", per="n_words", most=0.3),
    Rule("kinds_of_stop_words", "n_stop_words", least=2),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
)


def _repeated_positions(words: Column) -> Column:
    """Ascending start positions of the 3-word windows that occur at least twice (windows compared by 64-bit hash)."""

    def positions(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def repeated(marks: Column) -> Column:
            return F.sort_array(F.transform(
                F.filter(marks, lambda m, i: (F.get(marks, i - 1)["h"].eqNullSafe(m["h"]))
                         | (F.get(marks, i + 1)["h"].eqNullSafe(m["h"]))),
                lambda m: m["at"]))

        return once(ordered, repeated)

    windows = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))
    none = F.array().cast("array<int>")
    return once(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), positions(h)).otherwise(none))


def _covered_words(positions: Column) -> Column:
    """How many words the 3-word windows at ``positions`` cover together."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return once(positions, covered)


def _stop_words(lang: Column) -> Column:
    """The stop words of a language, those of all languages if it is not known, or null if it has no list."""
    code = F.lower(F.regexp_extract(lang, "^[A-Za-z]*", 0))
    listed = F.when(F.coalesce(code, F.lit("")) == "", F.array(*map(F.lit, sorted(set().union(*STOP_WORDS.values())))))
    for words in {id(w): w for w in STOP_WORDS.values()}.values():
        codes = [c for c, w in STOP_WORDS.items() if w is words]
        listed = listed.when(code.isin(codes), F.array(*map(F.lit, words)))
    return listed


def _language(documents: DataFrame) -> Column:
    return (documents["lang"] if "lang" in documents.columns else F.lit(None)).cast("string")


def measures(text: Column, lang: Column) -> Column:
    """All measures of ``text`` as one struct of longs. A null text counts as empty: all are 0.

    ``n_stop_words`` is null for a language without a list.
    """
    text = F.coalesce(text, F.lit(""))

    def measured(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _covered_words(_repeated_positions(words)),
            "n_exclamations": F.regexp_count(text, F.lit("!+")),
            "n_stop_words": F.array_size(F.array_intersect(words, _stop_words(lang))),
            "n_lines": F.size(lines),
        }
        return F.struct(*[value.cast("long").alias(name) for name, value in values.items()])

    words = F.array_remove(F.split(text, WORD_GAP), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return once(words, lambda w: once(lines, lambda n: measured(w, n)))


def base_failed(found: Column) -> Column:
    """Too short, or more than half of all words lie in repeated 3-word windows."""
    return (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEAT_PERCENT * found["n_words"])


def passes(found: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The threshold table as one Boolean expression over the struct ``found``; a null measure breaks no rule."""
    verdict = F.lit(True)
    for rule in rules:
        value = found[rule.measure]
        if rule.per:
            value = value / F.greatest(found[rule.per], F.lit(1))
        if rule.least is not None:
            verdict = verdict & F.coalesce(value >= rule.least, F.lit(True))
        if rule.most is not None:
            verdict = verdict & F.coalesce(value <= rule.most, F.lit(True))
    return verdict


def keep_good_documents(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``documents`` whose text passes the base checks and every rule, columns unchanged."""
    found = measures(documents[text_column], _language(documents))
    return documents.where(once(found, lambda m: ~base_failed(m) & passes(m)))


def rate_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its measures, ``base_failed`` and ``kept``.

    Null or empty texts have no words, so they fail. Repeated rows are rated
    each for itself; an empty table gives an empty result.
    """
    found = F.col("found")
    return documents.select(
        documents[id_column].alias("doc_id"), measures(documents[text_column], _language(documents)).alias("found")
    ).select("doc_id", "found.*", base_failed(found).alias("base_failed"), (~base_failed(found) & passes(found)).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate every document of the ``documents`` table by the quality rules."""
    return rate_documents(read_documents(spark, tables_dir))
