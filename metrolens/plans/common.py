"""Shared steps of the jobs: the clean fact and its rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrolens.operators import cleaning, ridership
from metrolens.session import dataset_output_dir, ensure_checkpoint_dir
from metrolens.sources import tables


def out_path(spark: SparkSession, data_dir: str, name: str, out_dir: str | None = None) -> str:
    base = out_dir or dataset_output_dir(spark, data_dir)
    return f"{base.rstrip('/')}/{name}"


def clean_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_ridership(tables.ridership_raw(spark, data_dir))


def fact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (year, line, station) rollup of the clean fact, checkpointed.

    The landed rows are read once and summed under their landed names; the
    names are cleaned on the sums.  Both rollups are bounded by years x lines x
    stations, so materialising them is cheap.
    """
    ensure_checkpoint_dir(spark)
    landed = ridership.landed_rollup(tables.ridership_raw(spark, data_dir)).checkpoint(eager=True)
    return ridership.clean_rollup(landed).checkpoint(eager=True)
