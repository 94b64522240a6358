"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdercheck.session import is_single_machine


def get_shared_folder(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlsplit(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="holdercheck-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result is neither recomputed downstream nor lost."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_aggregates(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the given aggregates in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_aggregates(rows, count=F.count("*"))
    return materialized_df, metrics["count"]
