from riskgrove.llm.workers import BATCH_BYTES, BATCH_SETTING, limit_worker_memory


def test_applies_defaults_without_overriding_existing_settings(spark, monkeypatch):
    environment = spark.sparkContext.environment
    monkeypatch.setitem(environment, "NUMPY_MADVISE_HUGEPAGE", "1")
    spark.conf.set(BATCH_SETTING, 1234)
    limit_worker_memory(spark)
    user_setting = spark.conf.get(BATCH_SETTING)
    spark.conf.unset(BATCH_SETTING)
    limit_worker_memory(spark)

    assert (user_setting, spark.conf.get(BATCH_SETTING)) == ("1234", str(BATCH_BYTES))
    assert environment["NUMPY_MADVISE_HUGEPAGE"] == "1"
    assert environment["ARROW_DEFAULT_MEMORY_POOL"] == "system"
