"""Spark sessions and sample data for tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from blockweir.session import build_session

# Disable automatic broadcast joins to get the plans Spark would use for large tables.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def sample_folder(name: str) -> Path:
    """Return the path to a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / name


def local_session() -> SparkSession:
    spark = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def session_with(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create an isolated session with ``settings``, so they do not leak into other tests."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text: the final adaptive plan if ``df`` was collected, otherwise the initial plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
