"""Labelling numbers by divisibility rules, and the fizzbuzz job built on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import new_run_dir
from tributary.sources.tables import read_table
from tributary.streaming.sinks import write_text_lines


def sequence_source(spark: SparkSession, first: int, last: int) -> DataFrame:
    """The numbers ``first`` to ``last``, both included, as column ``n``; generated in parallel."""
    return spark.range(first, last + 1).select(F.col("id").alias("n"))


def rule_label(n: Column, rules: DataFrame, default: str = "") -> Column:
    """Label of the lowest ``rule_no`` whose ``divisors`` all divide ``n``, else ``default``.

    A divisor of 0 never divides; a rule with no divisors always matches.
    """
    # Rule tables are configuration: held as one sorted array, they add one expression however many they are.
    rows = sorted(rules.select("rule_no", "divisors", "label").collect(), key=lambda r: r.rule_no)
    if not rows:
        return F.lit(default)
    table = F.array(*[
        F.struct(F.lit(r.label).alias("label"),
                 F.array(*[F.lit(d).cast("long") for d in r.divisors or []]).cast("array<long>").alias("divisors"))
        for r in rows])

    def divides(d: Column) -> Column:
        return F.coalesce(F.when(d != 0, n % d == 0), F.lit(False))

    matching = F.filter(table, lambda rule: F.forall(rule["divisors"], divides))
    return F.when(F.size(matching) > 0, F.get(matching, F.lit(0))["label"]).otherwise(F.lit(default))


def label_by_rules(spark: SparkSession, tables_dir: str, last: int = 100) -> DataFrame:
    """Each number from 1 to ``last`` with its rule label (empty string when no rule matches)."""
    rules = read_table(spark, tables_dir, "label_rules")
    numbers = sequence_source(spark, 1, last)
    return numbers.select("n", rule_label(F.col("n"), rules).alias("label"))


def fizzbuzz_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the numbers 1..100 labelled ``fizzbuzz`` and export each as a text line."""
    kept = label_by_rules(spark, tables_dir).where(F.col("label") == "fizzbuzz").select("n")
    out = new_run_dir(spark, "fizzbuzz")
    write_text_lines(kept.select(F.col("n").cast("string").alias("line")), "line", out)
    return spark.read.text(out).select(F.col("value").cast("long").alias("n"))
