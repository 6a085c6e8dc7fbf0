"""Secrets in texts, found through an inverted index of trigrams.

Each rule's regular expression gives a Boolean trigram query. The index holds
one posting per document and needed trigram; intersecting the postings leaves
the documents in which a rule can match at all, and only those are searched
with its expression. Rules without a mandatory trigram search every text.
Everything runs as built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.frames import free_name, once, read_documents
from tributary.llm.trigram_queries import trigram_query


@dataclass(frozen=True)
class SecretRule:
    """``value_group`` of a match must have ``least`` characters or more; shorter matches are dropped."""

    kind: str
    pattern: str
    least: int = 0
    value_group: int = 0


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               12, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

#: What can stand between the lines of a key: line ends, also escaped ones, and marks of comments and quotes.
KEY_GAP = r"""(?:[\s>#*"',;+/]|\\+[nrt])*+"""
#: No more text in this line.
LINE_END = r"""(?![\x20\t]*+[^\s\\"',;])"""
#: A key without its end line: headers of encrypted keys, base64 lines, and a shorter last one.
CUT_OFF_KEY = (
    rf"(?:(?:{KEY_GAP}(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+)*+"
    rf"(?:{KEY_GAP}(?:[A-Za-z0-9+/=]{{40,}}+|[A-Za-z0-9+/=]{{16,}}+{LINE_END}))++"
    rf"(?:{KEY_GAP}[A-Za-z0-9+/=]++{LINE_END})?+)?+")
#: A key reaches to its end line, unless another block begins or ends before that.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END)\x20)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|{CUT_OFF_KEY})")

#: Published token formats of common services.
FORMAT_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[0-9A-Za-z_-]{35}"),
    SecretRule("stripe", r"sk_live_[0-9a-zA-Z]{16,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)

RULES = BASE_RULES + FORMAT_RULES
SPAN = "struct<start:int,kind:int,end:int>"
#: Matches of a text that are handled together.
BLOCK = 256


def postings(texts: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The inverted index (``trigram``, ``doc_id``) of (``doc_id``, ``text``) for the trigrams the rules need."""
    needed = sorted({t for r in rules for clause in trigram_query(r.pattern) for option in clause for t in option})
    lowered = texts.select("doc_id", F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in needed]))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Per document the rules (by position in ``rules``) whose trigram queries its postings fulfil."""

    def fulfilled(rule: SecretRule) -> Column:
        clauses = [
            reduce(or_, [reduce(and_, [F.array_contains("trigrams", t) for t in sorted(option)])
                         for option in sorted(clause, key=sorted)])
            for clause in sorted(trigram_query(rule.pattern), key=lambda c: sorted(map(sorted, c)))
        ]
        return reduce(and_, clauses)

    gathered = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
    possible = F.array_compact(F.array(*[
        F.when(fulfilled(r), F.lit(k)) for k, r in enumerate(rules) if trigram_query(r.pattern)]))
    return gathered.select("doc_id", possible.alias("rules")).where(F.size("rules") > 0)


def _in_blocks(items: Column) -> Column:
    """``items`` as an array of arrays of at most BLOCK items.

    Built-in functions append to an array by copying it. Walking a text's
    matches block by block bounds that copy, however many there are.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda start: F.slice(items, start, BLOCK))


def _running(blocks: Column, first: Column, after: Callable[[Column, Column], Column]) -> Column:
    """What ``after`` makes of ``first`` before each of ``blocks``, and after the last."""
    return F.aggregate(blocks, F.array(first), lambda seen, block: F.array_append(
        seen, after(F.element_at(seen, F.lit(-1)), block)))


def _matches(text: Column, kind: int, rule: SecretRule) -> Column:
    """Spans of the rule's matches, in code points: what lies between matches gives their positions."""
    pieces = F.zip_with(
        F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)),
        lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")))
    pieces = F.filter(pieces, lambda p: p["found"].isNotNull())

    def beyond(at: Column, piece: Column) -> Column:
        return at + piece["gap"] + F.length(piece["found"])

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        end = start + F.length(piece["found"])
        value = (F.regexp_extract(piece["found"], rule.pattern, rule.value_group) if rule.value_group
                 else piece["found"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        spans = F.when(F.length(value) >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def spans(blocks: Column, starts: Column) -> Column:
        none = F.array().cast(f"array<{SPAN}>")
        return F.flatten(F.transform(blocks, lambda block, k: F.aggregate(
            block, F.struct(F.get(starts, k).alias("at"), none.alias("spans")), add, lambda state: state["spans"])))

    return once(pieces, lambda found: once(_in_blocks(found), lambda blocks: once(
        _running(blocks, F.lit(0), lambda at, block: F.aggregate(block, at, beyond)),
        lambda starts: spans(blocks, starts))))


def add_secret_spans(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     rules: tuple[SecretRule, ...] = RULES) -> tuple[DataFrame, str]:
    """Add an array column of secret spans (start, kind, end), ordered; returns the DataFrame and the column's name.

    ``kind`` is the rule's position in ``rules``. A null text has no spans.
    Rows that share an id share their candidate rules, which changes no result.
    """
    name, own, found = (free_name(documents, n) for n in ("secret_spans", "indexed_id", "indexed_rules"))
    texts = documents.select(documents[id_column].alias("doc_id"), documents[text_column].alias("text"))
    listed = candidates(postings(texts, rules), rules).select(F.col("doc_id").alias(own), F.col("rules").alias(found))
    joined = documents.join(listed, documents[id_column].eqNullSafe(listed[own]), "left")
    text, none = F.col(f"`{text_column}`"), F.array().cast(f"array<{SPAN}>")
    spans = []
    for kind, rule in enumerate(rules):
        worth = F.array_contains(found, kind) if trigram_query(rule.pattern) else text.rlike(rule.pattern)
        spans.append(F.when(worth, _matches(text, kind, rule)).otherwise(none))
    every = F.sort_array(F.flatten(F.array(*spans)))
    return joined.withColumn(name, every).drop(own, found), name


def scan_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the base kinds;
    ``base_sha256`` digests their spans; ``spans`` lists those of all kinds as
    ``kind:start:end``, by start, comma-joined. Null and empty texts have none;
    repeated rows are scanned each for itself.
    """
    source = documents.select(documents[id_column].alias("doc_id"), documents[text_column].alias("text"))
    scanned, spans = add_secret_spans(source)
    kinds = F.array(*[F.lit(r.kind) for r in RULES])

    def listed(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    counts = [number(k).alias(f"n_{r.kind}") for k, r in enumerate(BASE_RULES)]
    base = listed(F.filter(spans, lambda s: s["kind"] < len(BASE_RULES)))
    return scanned.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col(spans)).alias("spans"))


def redact_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text_column`` replaced by ``mask``; all rows and columns stay."""
    scanned, spans = add_secret_spans(documents, id_column, text_column)
    text = F.col(f"`{text_column}`")

    def last_end(end: Column, block: Column) -> Column:
        return F.greatest(end, F.array_max(F.transform(block, lambda span: span["end"])))

    def without(block: Column, start: Column, end: Column) -> Column:
        """The text from ``start`` to ``end`` without the spans of ``block``; spans that touch share a mask."""

        def cut(local: Column) -> Column:
            def add(done: Column, span: Column) -> Column:
                before = F.substring(local, done["at"] - start + 1, span["start"] - done["at"])
                parts = F.when(span["start"] > done["at"], F.concat(done["parts"], F.array(before, F.lit(mask)))).when(
                    (span["start"] == 0) & (done["at"] == 0), F.array(F.lit(mask))).otherwise(done["parts"])
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.alias("parts"))

            state = F.struct(start.alias("at"), F.array().cast("array<string>").alias("parts"))
            return F.aggregate(block, state, add, lambda done: F.array_join(done["parts"], ""))

        return once(F.substring(text, start + 1, end - start), cut)

    def joined(blocks: Column, ends: Column) -> Column:
        parts = F.transform(blocks, lambda block, k: without(block, F.get(ends, k), F.get(ends, k + 1)))
        rest = F.substring(text, F.element_at(ends, F.lit(-1)) + 1, F.length(text))
        return F.concat(F.array_join(parts, ""), rest)

    clean = once(_in_blocks(F.col(spans)), lambda blocks: once(
        _running(blocks, F.lit(0), last_end), lambda ends: joined(blocks, ends)))
    masked = F.when(F.size(spans) > 0, clean).otherwise(text)
    return scanned.select(*[masked.alias(c) if c == text_column else F.col(f"`{c}`") for c in documents.columns])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every document of the ``documents`` table for secrets."""
    return scan_documents(read_documents(spark, tables_dir))
