"""Readers of the Parquet tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def read_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "geocodes")


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stopwords")
