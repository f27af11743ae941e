"""The file stream: one file per batch in arrival order, exact line numbers, and restart without loss."""

import os
import tempfile
import time

from tessera.streaming.listening import listening_totals, start_listening_totals


def drop(folder, name, lines, stamp):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))
    os.utime(path, (stamp, stamp))


def test_listening_totals_count_lines_sent_again_once(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "totals")
    schema = "file_name string, line_no long, line string"
    aliases = spark.createDataFrame([(3, 30)], "alias_id int, canonical_id int")

    def arrive(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        lines = spark.readStream.schema(schema).parquet(folder)
        start_listening_totals(lines, aliases, out, f"{out}/progress").awaitTermination()
        return sorted(map(tuple, listening_totals(spark, out).collect()))

    assert arrive(("f", 1, "7 3 2"), ("f", 2, "7 30 4"), ("f", 1, "7 3 2"), ("f", 3, "bad")) == [(7, 30, 6, 2)]
    assert arrive(("f", 2, "7 30 4"), ("g", 2, "7 5 0"), ("f", 3, "bad")) == [(7, 5, 0, 1), (7, 30, 6, 2)]
    assert [r.line for r in spark.read.parquet(f"{out}/rejected").collect()] == ["bad"]


def test_merged_listening_totals_equal_the_sum_of_all_batches(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "totals")
    schema = "file_name string, line_no long, line string"
    aliases = spark.createDataFrame([], "alias_id int, canonical_id int")
    spark.createDataFrame([("f", i, f"{i % 3} 5 {i}") for i in range(21)], schema).repartition(7).write.parquet(folder)
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)
    start_listening_totals(lines, aliases, out, f"{out}/progress", merge_every=3).awaitTermination()
    assert spark.read.parquet(f"{out}/added").where("merged").select("batch").distinct().count() == 2
    assert sorted(map(tuple, listening_totals(spark, out).collect())) == [(0, 5, 63, 7), (1, 5, 70, 7), (2, 5, 77, 7)]
