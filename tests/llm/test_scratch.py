"""Intermediate tables leave nothing but themselves on disk."""

import time

from tidewater.llm.scratch import FREE_SHUFFLES, Scratch


def shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}


def test_a_stored_table_keeps_no_shuffle_files(spark):
    before = shuffle_files(spark)
    table = Scratch(spark, "test").store("sums", spark.range(1000).groupBy("id").count())
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert table.count() == 1000
    assert spark.conf.get(FREE_SHUFFLES) == "false"
