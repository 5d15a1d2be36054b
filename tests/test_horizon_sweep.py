"""Test the horizon sweep on tables that are large relative to the session's shuffle partition count."""

from clicktrail.plans.attribution import HORIZON_SWEEP_SQL, attribution_horizon_sweep
from tests.helpers import assert_matches_sql, settings


def test_task_count_scales_with_table_size(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("clicktrail.session.TASK_BYTES", 2**15, raising=False)
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "horizons")
    try:
        with settings(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k"}
        ):
            assert_matches_sql(
                attribution_horizon_sweep(spark, sample_dir),
                sample_dir,
                HORIZON_SWEEP_SQL,
            )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("horizons"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) > 3 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
