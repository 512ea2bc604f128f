from pathlib import Path

from pyspark.sql import functions as F

from loanloom.llm.grouping import with_group_aggregates
from loanloom.llm.workspace import SHUFFLE_CLEANUP_CONF, Workspace
from loanloom.sources.storage import get_checkpoint_folder


def test_skewed_group_is_spread_evenly_across_partitions(
    spark, many_partitions, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 1, -1, id) AS key")
    aggregated = with_group_aggregates(
        skewed_df, ["key"], "id", {"first": F.col("id")}, count="n"
    )
    result = aggregated.withColumn("task", F.spark_partition_id()).toPandas()
    assert set(result.query("key == -1")[["first", "n"]].itertuples(index=False)) == {
        (1, 3000)
    }
    assert result.query("key != -1").eval("first == id and n == 1").all()
    assert result.task.value_counts().max() < 1.3 * 9000 / 8


def test_workspace_removes_tables_and_restores_session_conf(spark):
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    checkpoint_dir = Path(get_checkpoint_folder(spark))
    with Workspace(spark, "short-lived") as workspace:
        assert workspace.store(spark.range(5).distinct()).count() == 5
        assert list(checkpoint_dir.glob("short-lived-*"))
    assert not list(checkpoint_dir.glob("short-lived-*"))
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf
