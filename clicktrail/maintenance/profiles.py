"""Upserts and change detection for the stored user table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.schemas import PERSONAL_FIELDS, PROFILE_SCHEMA
from clicktrail.sources.files import materialize
from clicktrail.sources.user_files import read_users, read_users_with_position
from clicktrail.sources.versioned import VersionedTable


def upsert_profiles(profiles: VersionedTable, export_dir: str) -> None:
    """Upsert users from a directory of CSV files. If the run fails, the previous table version stays readable.

    A user's last record in the export replaces all their existing rows. ``status`` indicates whether a row was
    ``replaced``, ``inserted`` or ``kept`` by this run.
    """
    existing = profiles.read().select(*PROFILE_SCHEMA.names)
    latest = materialize(read_latest_profiles(profiles.spark, export_dir))
    existing_ids = existing.select(
        "user_id", F.lit("replaced").alias("status")
    ).distinct()

    upserts = latest.join(existing_ids, "user_id", "left").fillna(
        "inserted", ["status"]
    )
    unchanged = existing.join(latest, "user_id", "left_anti").withColumn(
        "status", F.lit("kept")
    )
    profiles.overwrite(unchanged.unionByName(upserts))


def read_latest_profiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read each user's last record from a directory of CSV files, ignoring records without a valid id."""
    return (
        read_users_with_position(spark, export_dir)
        .filter(F.col("user_id").isNotNull())
        .groupBy(F.col("user_id").cast("bigint").alias("user_id"))
        .agg(F.max_by(F.struct(*PERSONAL_FIELDS), "position").alias("cells"))
        .select("user_id", "cells.*")
    )


def find_removed_users(existing: DataFrame, export_dir: str) -> DataFrame:
    """Return the ids of existing users that are missing from the CSV export."""
    return (
        existing.select("user_id")
        .dropna()
        .subtract(read_users(existing.sparkSession, export_dir).select("user_id"))
    )


def diff_profiles(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """Return a field-level diff between the existing users and an export, for review before it is applied.

    ``change`` is ``joined`` or ``left`` for all fields of a user who is on one side only, and ``changed`` for
    a value found in none of the user's existing rows. If there are several existing values, the minimum is shown.
    """
    is_new, value = F.col("is_new"), F.col("text")
    change_type = (
        F.when(~F.col("was_stored"), "joined")
        .when(~F.col("is_listed"), "left")
        .otherwise("changed")
    )
    return (
        existing.select(*PROFILE_SCHEMA.names, F.lit(False).alias("is_new"))
        .union(latest.select(*PROFILE_SCHEMA.names, F.lit(True)))
        .filter(F.col("user_id").isNotNull())
        .unpivot(["user_id", "is_new"], PERSONAL_FIELDS, "field", "text")
        .groupBy("user_id", "field", "text")
        .agg(F.bool_or(~is_new).alias("is_old"), F.bool_or(is_new).alias("is_new"))
        .groupBy("user_id", "field")
        .agg(
            F.bool_or("is_old").alias("was_stored"),
            F.bool_or(is_new).alias("is_listed"),
            F.bool_or(F.col("is_old") & is_new).alias("is_same"),
            F.min(F.when(F.col("is_old"), value)).alias("old_value"),
            F.min(F.when(is_new, value)).alias("new_value"),
        )
        .filter(~F.col("is_same"))
        .select(
            "user_id", "field", change_type.alias("change"), "old_value", "new_value"
        )
    )
