"""Named data-quality rules: counting reports and quarantine.

A rule is a name plus a SQL predicate.  Rules count and keep rows; a rule
whose predicate is null counts as failed.  ``quarantine`` is the opt-in way
to split valid rows from rows that fail, carrying the failed rule names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.columns import holds

Rule = tuple[str, str]


def _passes(rule: Rule) -> Column:
    return holds(F.expr(rule[1]))


def expectation_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``rule``, ``passed``, ``failed``.

    All rules are counted in a single aggregation pass (map-side partial
    counts, one tiny shuffle), then turned into rows.
    """
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(_passes(r)).alias(f"_p{i}") for i, r in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_p{i}").alias("passed"))
        for i, (name, _) in enumerate(rules)]))
    return (counts.select("_n", stacked.alias("r"))
            .select(F.col("r.rule").alias("rule"), F.col("r.passed").alias("passed"),
                    (F.col("_n") - F.col("r.passed")).alias("failed")))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a row fails, in rule order; empty when none."""
    return F.array_compact(F.array(*[
        F.when(~_passes(r), F.lit(r[0])) for r in rules]))


def quarantine(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every row with ``failed_rules`` and ``is_valid`` added."""
    return (df.withColumn("failed_rules", failed_rules(rules))
            .withColumn("is_valid", F.size("failed_rules") == 0))


def split_quarantine(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``; rejected rows carry their failed rule names."""
    tagged = quarantine(df, rules)
    return (tagged.where("is_valid").drop("failed_rules", "is_valid"),
            tagged.where(~F.col("is_valid")).drop("is_valid"))


def observe_rules(df: DataFrame, rules: Sequence[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Count rule results while the frame is written, without another scan.

    Returns the observed frame and the ``Observation`` whose ``get`` holds
    ``_n`` and one ``_p<i>`` pass count per rule after the first action.
    """
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("_n"),
                          *[F.count_if(_passes(r)).alias(f"_p{i}") for i, r in enumerate(rules)])
    return observed, obs


def observation_report(spark, obs: Observation, rules: Sequence[Rule], table_name: str) -> DataFrame:
    """Turn observed rule counts into report rows for ``table_name``."""
    got = obs.get
    rows = [(table_name, name, int(got[f"_p{i}"]), int(got["_n"]) - int(got[f"_p{i}"]))
            for i, (name, _) in enumerate(rules)]
    return spark.createDataFrame(rows, "table_name string, rule string, passed bigint, failed bigint")
