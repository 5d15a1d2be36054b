"""Test that table maintenance operations are idempotent and fail safely."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clicktrail.maintenance.archive import merge_messages, rebuild_enriched_day
from clicktrail.maintenance.compaction import (
    CompactionError,
    compact,
    require_same_rows,
)
from clicktrail.maintenance.erasure import erase_profiles
from clicktrail.maintenance.profiles import upsert_profiles
from clicktrail.maintenance.totals import UserTotals, WindowTotals
from clicktrail.operators.enrich import enrich
from clicktrail.operators.events import get_latest_date
from clicktrail.plans.backfills import enrich_clicks
from clicktrail.plans.maintenance import MERGED_ARCHIVE_SQL, REBUILT_ENRICHED_CLICKS_SQL
from clicktrail.schemas import PROFILE_SCHEMA
from clicktrail.sources.shop import Shop
from clicktrail.sources.user_files import read_users
from clicktrail.sources.versioned import VersionedTable
from clicktrail.streaming.runner import drain_to_table
from tests.helpers import (
    assert_matches_sql,
    at,
    get_data_files,
    events,
    create_df,
    rows,
)


@pytest.fixture
def shop(spark, awkward_dir):
    return Shop(spark, awkward_dir)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), "processing_date")


def test_merge_is_idempotent_and_preserves_existing_files(spark, shop, table):
    table.overwrite(shop.clicks().withColumn("origin", F.lit("archive")))
    existing_files = get_data_files(table.read())
    for _ in range(2):
        merge_messages(table, shop.click_topic().read(spark))
    assert_matches_sql(
        table.read().drop("processing_date"), shop.data_dir, MERGED_ARCHIVE_SQL
    )
    assert existing_files < get_data_files(table.read())


def test_day_rebuild_is_idempotent_and_preserves_other_partitions(spark, shop, table):
    table.overwrite(enrich_clicks(spark, shop.data_dir))
    latest_date = get_latest_date(shop.clicks())
    unaffected_files = get_data_files(
        table.read().filter(F.col("processing_date") != latest_date)
    )
    users_df = read_users(spark, shop.restore_user_export())
    for _ in range(2):
        rebuild_enriched_day(table, shop.clicks(), users_df, latest_date)
    assert_matches_sql(table.read(), shop.data_dir, REBUILT_ENRICHED_CLICKS_SQL)
    assert (
        get_data_files(table.read().filter(F.col("processing_date") != latest_date))
        == unaffected_files
    )


def test_upsert_is_idempotent_and_missing_export_leaves_table_unchanged(
    spark, shop, tmp_path
):
    profiles_table = VersionedTable(spark, str(tmp_path / "profiles"))
    profiles_table.overwrite(shop.profiles())
    export_path = shop.restore_user_export()
    upsert_profiles(profiles_table, export_path)
    upserted_rows = rows(profiles_table.read(), *PROFILE_SCHEMA.names)

    upsert_profiles(profiles_table, export_path)
    with pytest.raises(PySparkException):
        upsert_profiles(profiles_table, str(tmp_path / "absent"))
    assert rows(profiles_table.read(), *PROFILE_SCHEMA.names) == upserted_rows


def test_erasure_rewrites_only_affected_partitions(spark, shop, table):
    clicks_df = events(
        spark,
        ("a", 0, 5, 1, 0),
        ("b", 0, 9, 1, 0),
        ("c", 0, 9, 1, 86_400),
        ("d", 0, None, 1, 0),
    )
    table.overwrite(enrich(clicks_df, shop.profiles()))
    unaffected_files = get_data_files(table.read().filter("event_id = 'c'"))
    for _ in range(2):
        erase_profiles(
            table, create_df(spark, "user_id bigint", [(5,), (5,), (404,), (None,)])
        )
    assert rows(table.read(), "event_id", "name") == [
        ("a", None),
        ("b", "Eve"),
        ("c", "Eve"),
        ("d", None),
    ]
    assert get_data_files(table.read().filter("event_id = 'c'")) == unaffected_files
    assert table.version() == 2


def read_names_from_parquet(directory: Path) -> set[str]:
    return {
        name
        for file in directory.rglob("*.parquet")
        for name in pq.read_table(file)["name"].to_pylist()
    }


def test_erasure_purges_profile_from_all_table_files(spark, shop, table, tmp_path):
    clicks_df = events(
        spark, ("a", 0, 5, 1, 0), ("b", 0, 9, 1, 0), ("c", 0, 9, 1, 86_400)
    )
    for _ in range(2):
        table.overwrite(enrich(clicks_df, shop.profiles()))
    assert erase_profiles(table, create_df(spark, "user_id bigint", [(5,)])) == []
    assert read_names_from_parquet(tmp_path) == {"Eve", None}
    assert [
        file.name for file in (tmp_path / "table" / "_manifests").glob("version-*")
    ] == ["version-0000000003.json"]


def test_erasure_reports_stale_directories_from_earlier_runs_without_deleting_them(
    spark, shop, table, tmp_path
):
    table.overwrite(
        enrich(
            events(spark, ("a", 0, 5, 1, 0), ("c", 0, 9, 1, 86_400)), shop.profiles()
        )
    )
    reopened_table = VersionedTable(spark, str(tmp_path / "table"), "processing_date")
    [stale_dir] = erase_profiles(
        reopened_table, create_df(spark, "user_id bigint", [(5,)])
    )
    assert read_names_from_parquet(Path(stale_dir)) == {"Di"}
    assert rows(reopened_table.read(), "name") == [("Eve",), (None,)]


def test_small_batch_does_not_rewrite_other_users_totals(spark, tmp_path):
    totals = UserTotals(spark, str(tmp_path), writes_per_tier=3)
    totals.add(events(spark, *[("p", 0, user_id, 5) for user_id in range(50)]), {})
    existing_files = get_data_files(totals.table.read())
    totals.add(events(spark, ("q", 9, 1, None)), {})
    assert (
        existing_files < get_data_files(totals.table.read())
        and totals.table.read().count() == 51
    )

    totals.add(events(spark, ("r", None, 1, 2)), {})
    assert totals.table.read().count() == 50
    assert rows(totals.read())[:2] == [(0, 1, 5, at(0), at(0)), (1, 3, 7, at(0), at(9))]


def test_late_purchase_updates_windows_and_reload_is_idempotent(spark, tmp_path):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    purchases_df = events(spark, ("on time", 1, 1, 10, 1), ("late", 6, 1, None, 86_400))
    for day in (first_day, second_day, first_day, second_day):
        WindowTotals(spark, str(tmp_path)).load(purchases_df, day)
    assert rows(WindowTotals(spark, str(tmp_path)).read()) == [
        (at(-5), at(5), 1, 10, 1, first_day),
        (at(0), at(10), 2, 10, 2, second_day),
        (at(5), at(15), 1, None, 1, second_day),
    ]


def test_compaction_merges_stream_output_into_one_file_per_small_partition(shop, table):
    clicks_df = shop.click_archive_stream().withColumn(
        "processing_date", F.to_date("processing_ts")
    )
    landed_df = drain_to_table(clicks_df, "landed")
    compact(table, landed_df)
    assert rows(table.read()) == rows(landed_df)
    assert (
        len(get_data_files(landed_df))
        > len(get_data_files(table.read()))
        == len(set(rows(landed_df, "processing_date")))
    )


def test_compaction_splits_large_partition_of_identical_rows(spark, table):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr(
        "'copy' AS id", "date '2024-01-01' AS processing_date"
    )
    table.overwrite(duplicates_df)
    compact(table, file_bytes=1)
    assert rows(table.read()) == rows(table.read(version=1))
    assert 1 < len(get_data_files(table.read())) <= 8


def test_compacted_file_is_splittable_by_row_group(spark, table, monkeypatch):
    monkeypatch.setattr("clicktrail.session.TASK_BYTES", 2**16, raising=False)
    table.overwrite(
        spark.range(30_000).selectExpr(
            "md5(string(id)) AS id", "date '2024-01-01' AS processing_date"
        )
    )
    original_conf = spark.conf.getAll
    compact(table)
    [path] = get_data_files(table.read())
    assert pq.ParquetFile(path.removeprefix("file:")).num_row_groups > 8
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "altered", [[(1, None)], [(1, None), (None, 1)], [(1, None), (2, None)]]
)
def test_row_validation_detects_missing_duplicate_moved_null_and_changed_value(
    spark, altered
):
    original_df = create_df(spark, "a int, b int", [(1, None)] * 2)
    with pytest.raises(CompactionError):
        require_same_rows(original_df, create_df(spark, "a int, b int", altered))
