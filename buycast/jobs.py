"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from buycast.plans import (
    backtests,
    cycles,
    daily,
    evaluation,
    experiments,
    features,
    increments,
    ingest,
    matrices,
    prediction,
    profiles,
    samples,
    score_lists,
    training,
    variants,
)
from buycast.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    profiles,
    samples,
    features,
    matrices,
    cycles,
    training,
    prediction,
    variants,
    daily,
    backtests,
    experiments,
    score_lists,
    evaluation,
    increments,
    streams,
)


def _is_job(name: str, member: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(name, member)
}
