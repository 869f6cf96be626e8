"""Tests for partitioned table writes."""

from bathecast.sources.table import PartitionField, Table


def test_write_to_few_partitions_avoids_sort(spark, tmp_path):
    sc = spark.sparkContext
    df = spark.range(0, 1000, 1, 1).selectExpr("id", "id % 7 as kind")
    sc.addJobTag(tmp_path.name)
    try:
        written_df = Table(
            spark,
            str(tmp_path),
            PartitionField("of_kind", "kind", "kind"),
            compact=False,
        ).replace(df)
    finally:
        sc.removeJobTag(tmp_path.name)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        jvm_sc.statusTracker().getJobIdsForTag(tmp_path.name),
    )
    stages = [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
    assert sorted(written_df.collect()) == df.collect()
