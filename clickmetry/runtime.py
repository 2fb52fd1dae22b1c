"""Shared settings: the observation period and the session's durable scratch space."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Period:
    """Half-open observation period ``[start, end)`` of whole days.

    ``end`` is also the prediction day: recency is measured up to it, so for a
    31-day month it is day 32 of the month.
    """

    start: dt.date
    end: dt.date

    @property
    def days(self) -> int:
        return (self.end - self.start).days

    @property
    def start_text(self) -> str:
        return self.start.isoformat()

    @property
    def end_text(self) -> str:
        return self.end.isoformat()

    @property
    def anchor_day(self) -> int:
        """Day number of the prediction day (32 for a 31-day month)."""
        return self.days + 1


# The click log covers January 2026; purchases are predicted for 2026-02-01.
JANUARY_2026 = Period(dt.date(2026, 1, 1), dt.date(2026, 2, 1))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the
    one already set on the SparkContext). Only a local-mode session may fall
    back to a fresh temporary folder; on a cluster a machine-local folder is
    not visible to other executors, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="clickmetry-ckpt-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running clickmetry jobs")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/clickmetry-{name}-{uuid.uuid4().hex[:12]}"


def new_run_folder(root: str, name: str = "run") -> str:
    """A new, unique folder path under ``root`` for one run's outputs.

    Names start with a UTC timestamp, so the newest run sorts last; earlier runs
    are left in place, never deleted.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be opened with Python's file API."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
