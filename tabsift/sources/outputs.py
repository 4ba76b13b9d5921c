"""The output directory for a job run's tables, models and metrics."""

import json
import logging
import uuid
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tabsift.sources import filesystem
from tabsift.sources.models import Storable
from tabsift.workspace import run_concurrently, get_shared_dir, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutput:
    """Writes named outputs under one directory, never overwriting existing data."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        job_name: str,
        out_dir: str | None,
        resume: bool = False,
    ) -> Self:
        """Open ``out_dir``, defaulting to a new path under the application's shared directory.

        Fail fast if the directory is not empty, unless ``resume`` is set.
        """
        if out_dir and not resume and filesystem.list_names(spark, out_dir):
            raise FileExistsError(
                f"{out_dir} is not empty; give each run a folder of its own"
            )
        output_path = (
            out_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"
        )
        log.info("%s writes to %s", job_name, output_path)
        return cls(spark, str(output_path))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back to avoid recomputation."""
        return write_table(df, self.path(name), partition_by)

    def tables(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and read them back, keyed by name."""
        write_tasks = [partial(self.table, name, df) for name, df in dfs.items()]
        return dict(zip(dfs, run_concurrently(self.spark, *write_tasks)))

    def model(self, name: str, model: Storable) -> None:
        """Save a fitted model as ``<name>.json``."""
        model.save(self.spark, self.path(f"{name}.json"))

    def report(self, name: str, **metrics: object) -> None:
        """Log metrics and save them as ``<name>.json``."""
        log.info("%s: %s", name, metrics)
        filesystem.write_text(
            self.spark, self.path(f"{name}.json"), json.dumps(metrics, indent=1)
        )
