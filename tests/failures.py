"""Simulate cluster failures in a local Spark session."""


def simulate_executor_loss(spark) -> None:
    """Discard executor-local state: shuffle output and cached blocks."""
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(sc._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
