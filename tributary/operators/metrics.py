"""Observing a DataFrame as it passes through, without changing it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation


def tap_metrics(df: DataFrame, name: str, *aggs: Column) -> tuple[DataFrame, Observation | None]:
    """Attach named aggregate metrics to ``df``; rows pass on unchanged.

    The metrics of a batch are in ``observation.get`` once an action has run.
    Those of a stream come with the progress of each micro-batch, under
    ``observedMetrics[name]``, and there is no observation to return.
    """
    if df.isStreaming:
        return df.observe(name, *aggs), None
    observation = Observation(name)
    return df.observe(observation, *aggs), observation
