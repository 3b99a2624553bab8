"""Queries about devices, over the app launch table (one row per launch delivered) and app events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import audience
from eventide.sources.tables import read_table


def active_devices_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active devices per day, and over the 7 and 30 days that end with it."""
    return audience.active_devices_rolling(read_table(spark, data_dir, "app_launches"))


def device_retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices by day, os and channel of their first launch, and how many launch again 1, 7 and 30 days later."""
    return audience.retention_by_cohort(read_table(spark, data_dir, "app_launches"))


def device_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active devices per week: new, kept from the week before, back after a break, and lost."""
    return audience.weekly_growth(read_table(spark, data_dir, "app_launches"))


def heavy_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test devices and bots: devices behind more than 1% of a day's app events."""
    return audience.heavy_devices_daily(read_table(spark, data_dir, "app_events"))
