from strata import session


def test_larger_tables_get_more_shuffle_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 1000)
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    started = []
    for rows in (10, 100_000):
        spark.range(rows).write.parquet(f"{tmp_path}/{rows}/numbers.parquet")
        session.size_shuffles(spark, f"{tmp_path}/{rows}", ["numbers", "missing"])
        started.append(int(spark.conf.get(first)))
    spark.conf.unset(first)
    assert started[0] == int(spark.conf.get("spark.sql.shuffle.partitions")) and started[1] > 100


def test_shuffled_rows_are_dealt_in_small_tasks(spark):
    session.apply_runtime_conf(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    tasks = spark.range(1_500_000).repartition("id").rdd.getNumPartitions()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")
    assert tasks > 1
