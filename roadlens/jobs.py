"""Every batch job by name: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadlens.plans import (
    approx,
    chains,
    dashboard,
    feed,
    geo,
    history,
    ingest,
    models,
    profiles,
    quality,
    reports,
    risk,
    stores,
    summaries,
)

MODULES = [summaries, reports, profiles, quality, feed, ingest, stores, geo, approx, chains, models, risk, history, dashboard]


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    out = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_") and callable(getattr(module, attr)):
                out[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(out.items()))
