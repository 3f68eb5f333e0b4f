"""Shared plumbing for the jobs: loading feeds and persisting results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from urbanpulse.session import materialize, run_folder
from urbanpulse.sources.documents import traffic_doc_readings
from urbanpulse.sources.no2 import no2_line_readings
from urbanpulse.sources.tables import read_docs, read_lines
from urbanpulse.sources.traffic import folder_readings, traffic_readings

_log = logging.getLogger(__name__)


def offset_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic readings whose time carries an offset or Z."""
    return traffic_readings(read_lines(spark, base_dir, "traffic_lines"), "offset")


def folder_scan_readings(spark: SparkSession, base_dir: str, exclude_files=()) -> DataFrame:
    """Traffic readings as the monthly folder job reads them."""
    return folder_readings(read_lines(spark, base_dir, "traffic_lines"), exclude_files)


def no2_text_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the NO2 text export."""
    return no2_line_readings(read_lines(spark, base_dir, "no2_lines"))


def traffic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable traffic documents with their absolute instant."""
    return traffic_doc_readings(read_docs(spark, base_dir, "traffic_docs"))


def output_folder(spark: SparkSession, job: str, output: str | None) -> str:
    """The given output folder, or a fresh one for this run of ``job``."""
    if output:
        return output.rstrip("/")
    folder = run_folder(spark, job)
    _log.info("%s writes to %s", job, folder)
    return folder


def persist(df: DataFrame, folder: str, name: str = "result") -> DataFrame:
    """Write a result table under ``folder`` and return it read back."""
    return materialize(df, f"{folder}/{name}")
