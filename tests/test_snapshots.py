"""Merges into a sliced table: what is stored, read, kept after a failure, and left over."""

import pytest
from pyspark.sql import functions as F

from relata.sources.snapshots import merge_snapshot, read_snapshot, replaced_slices

SCHEMA = "agency string, year int, place string, value long"


def largest(rows):
    return rows.groupBy("agency", "year", "place").agg(F.max("value").alias("value"))


def merge(spark, path, rows, combine=largest):
    return merge_snapshot(path, spark.createDataFrame(rows, SCHEMA), ["agency", "year"], combine)


def current(spark, path):
    schema = spark.createDataFrame([], SCHEMA).schema
    return sorted(map(tuple, read_snapshot(spark, path, schema).collect()), key=repr)


FIRST = [("a/b=c", 2020, "x", 1), ("a/b=c", 2020, "y", 5), (None, 2020, "x", 2), ("", None, "x", 3)]


def test_one_row_per_key_is_stored(spark, out_dir):
    merge(spark, out_dir, FIRST)
    touched = merge(spark, out_dir, [("a/b=c", 2020, "x", 4), ("a/b=c", 2020, "y", 2)])
    assert sorted(map(tuple, touched.collect())) == [("a/b=c", 2020, "x", 4), ("a/b=c", 2020, "y", 5)]
    expected = [("a/b=c", 2020, "x", 4), ("a/b=c", 2020, "y", 5), *FIRST[2:]]
    assert current(spark, out_dir) == sorted(expected, key=repr)


def test_only_touched_slices_are_read(spark, out_dir):
    merge(spark, out_dir, FIRST)
    seen = []

    def watch(rows):
        seen.append(rows.count())
        return largest(rows)

    merge(spark, out_dir, [(None, 2020, "z", 9)], watch)
    assert seen == [2]  # the stored row without an agency and the new one


def test_a_failed_merge_changes_nothing(spark, out_dir):
    merge(spark, out_dir, FIRST)
    before = current(spark, out_dir)
    broken = lambda rows: largest(rows).withColumn("value", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        merge(spark, out_dir, [("a/b=c", 2020, "x", 100)], broken)
    assert current(spark, out_dir) == before
    merge(spark, out_dir, [("a/b=c", 2020, "x", 100)])
    assert ("a/b=c", 2020, "x", 100) in current(spark, out_dir)


def test_replaced_folders_are_listed_and_kept(spark, out_dir):
    merge(spark, out_dir, FIRST)
    schema = spark.createDataFrame([], SCHEMA).schema
    reader = read_snapshot(spark, out_dir, schema)
    merge(spark, out_dir, FIRST[:2])
    old = [r.folder for r in replaced_slices(spark, out_dir).collect()]
    assert len(old) == 1 and spark.read.schema(schema).parquet(*old).count() == 2
    assert reader.count() == 4  # a read that began before the merge still works


def test_nothing_to_merge(spark, out_dir):
    assert merge(spark, out_dir, []).count() == 0
    assert current(spark, out_dir) == []
