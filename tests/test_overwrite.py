from relata.sources.sinks import write_parquet


def test_overwrite_replaces_all_partitions_in_a_dynamic_session(spark, out_dir):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_parquet(spark.createDataFrame([(1, "a"), (2, "b")], "x int, k string"), f"{out_dir}/t", ["k"])
        write_parquet(spark.createDataFrame([(3, "a")], "x int, k string"), f"{out_dir}/t", ["k"])
        assert [tuple(r) for r in spark.read.parquet(f"{out_dir}/t").collect()] == [(3, "a")]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
