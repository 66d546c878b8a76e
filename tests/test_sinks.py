"""Sinks never replace what is there: results go to new folders, batches count once."""

import pytest
from pyspark.errors import AnalysisException

from sprayguard.sources.io import BatchLog, write_table


def test_a_batch_counts_once(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    assert log.read() is None
    spark.range(7).write.parquet(log.attempt())  # an attempt that never got to its record
    log.write(spark.range(5), 0)
    log.write(spark.range(100), 0)
    log.write(spark.range(2), 1)
    assert sorted((r.batch_id, r.id) for r in log.read().collect()) == [(0, i) for i in range(5)] + [(1, 0), (1, 1)]


def test_a_snapshot_stands_for_the_batches_before_it(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"))
    rows = lambda: sorted((r.batch_id, r.id) for r in log.read().collect())
    for batch in range(4):
        log.write(spark.range(2), batch)
    before = rows()
    log.compact(after=4)
    assert len(log.attempts()) == 4
    spark.range(7).write.parquet(log.attempt())  # a snapshot that never got to its record
    assert rows() == before
    log.compact(after=3)
    assert len(log.attempts()) == 1 and rows() == before
    log.write(spark.range(9), 3)
    log.write(spark.range(1), 4)
    assert len(log.attempts()) == 2 and rows() == [*before, (4, 0)]
    log.compact(lambda kept: kept.where("batch_id > 2"))
    assert rows() == [(3, 0), (3, 1), (4, 0)]


def test_an_empty_partitioned_table_keeps_its_schema(spark):
    written = write_table(spark.range(0).selectExpr("id", "'a' AS part"), "nothing", partition_by=["part"])
    assert written.count() == 0 and set(written.columns) == {"id", "part"}


def test_write_table_refuses_an_existing_path(spark, tmp_path):
    target = str(tmp_path / "result")
    assert write_table(spark.range(3).toDF("x"), "result", target).count() == 3
    with pytest.raises(AnalysisException):
        write_table(spark.range(7).toDF("x"), "result", target)
    assert spark.read.parquet(target).count() == 3


def test_write_table_without_path_takes_a_fresh_folder(spark):
    a = write_table(spark.range(2).toDF("x"), "fresh")
    b = write_table(spark.range(4).toDF("x"), "fresh")
    assert (a.count(), b.count()) == (2, 4)
    assert a.inputFiles()[0].rsplit("/", 2)[0] != b.inputFiles()[0].rsplit("/", 2)[0]
