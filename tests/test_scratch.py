"""Intermediate results go under the session's configured checkpoint folder."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from relata.sources.scratch import checkpoint_root, discard, materialize, scratch_path


def test_scratch_lives_under_the_configured_checkpoint_folder(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    assert root.replace("file:", "").startswith(configured)
    path = scratch_path(spark, "probe")
    assert path.startswith(root) and "relata-scratch/probe-" in path
    assert scratch_path(spark, "probe") != path


def test_materialize_round_trips_rows_and_schema(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n long, s string")
    back = materialize(df, "probe")
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]


def test_long_texts_reach_python_a_few_at_a_time(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    sizes = F.pandas_udf(lambda texts: pd.Series([int(texts.str.len().sum())] * len(texts)), "long")
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("x"), 10_000).alias("text"))
    batches = materialize(texts.select(sizes("text").alias("chars")), "batches")
    assert batches.count() == 3000
    assert batches.agg(F.max("chars")).first()[0] < 8_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before


def test_discard_removes_only_what_was_materialized(spark, tmp_path):
    written = materialize(spark.range(5), "numbers")
    spark.range(3).write.parquet(f"{tmp_path}/own")
    path = written.inputFiles()[0].rsplit("/", 1)[0]
    discard(written)
    assert spark.read.parquet(path).count() == 0
    own = spark.read.parquet(f"{tmp_path}/own")
    with pytest.raises(KeyError):
        discard(own)
    assert own.count() == 3
