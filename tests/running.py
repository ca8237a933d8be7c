"""Helpers for running jobs in tests. Jobs mostly wait on Spark, so they run concurrently."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import SparkSession

from tests.frames import collect
from tickfold.sources.store import Outputs


class JobResults:
    """Results of running jobs on one data directory. A job's exception is raised when its result is accessed."""

    def __init__(self, spark: SparkSession, data_dir: str, jobs: Iterable[Callable]):
        self._outputs = {job: Outputs(spark) for job in jobs}

        def run_job(job: Callable) -> pd.DataFrame:
            writes_tables = "out_dir" in inspect.signature(job).parameters
            return collect(
                job(
                    spark,
                    data_dir,
                    **({"out_dir": self._outputs[job].folder} if writes_tables else {}),
                )
            )

        with ThreadPoolExecutor(8) as pool:
            self._results = {job: pool.submit(run_job, job) for job in self._outputs}

    def __getitem__(self, job: Callable) -> pd.DataFrame:
        return self._results[job].result()

    def folder(self, job: Callable) -> str:
        """Return the job's output directory."""
        return self._outputs[job].folder

    def stored(self, job: Callable, table: str) -> pd.DataFrame:
        """Read the snapshot of an output table that the job committed once."""
        return pd.read_parquet(f"{self.folder(job)}/{table}/commit=1/kind=snapshot")


def job_name(job: Callable) -> str:
    """Return the job's name for use as a test ID, unwrapping ``functools.partial`` if needed."""
    return getattr(job, "func", job).__name__


@contextmanager
def task_limits(spark: SparkSession, **limits: int) -> Iterator[None]:
    """Temporarily lower per-task limits so that small tables exercise the code paths for large ones."""
    for name, value in limits.items():
        spark.conf.set(f"spark.tickfold.{name}", value)
    try:
        yield
    finally:
        for name in limits:
            spark.conf.unset(f"spark.tickfold.{name}")
