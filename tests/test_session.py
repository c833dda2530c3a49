import pyarrow.parquet as pq

from sensorlake.session import materialize


def test_large_rows_are_not_held_together(spark):
    df = spark.range(0, 10, 1, 1).selectExpr("id", "repeat('x', 1000) AS text")
    [file] = materialize(df, "large-rows", rows_at_once=2).inputFiles()
    written = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert [written.row_group(i).num_rows for i in range(written.num_row_groups)] == [2] * 5
