"""Sessions sized for their input."""

from pyspark.sql import functions as F

from martlet.operators.numbering import number_rows
from martlet.session import INPUT_PER_PARTITION, sized_session

PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_larger_inputs_get_more_partitions(spark):
    assert sized_session(spark, 0) is spark
    found = {n: int(sized_session(spark, n * INPUT_PER_PARTITION).conf.get(PARTITIONS)) for n in (50, 500)}
    assert found == {50: 50, 500: 500}
    assert spark.conf.get(PARTITIONS, None) is None


def test_a_sized_session_keeps_the_settings_of_its_caller(spark):
    spark.conf.set("martlet.test", "kept")
    sized = sized_session(spark, 100 * INPUT_PER_PARTITION)
    spark.conf.unset("martlet.test")
    assert sized.conf.get("martlet.test") == "kept"
    assert sized.conf.get("spark.checkpoint.dir") == spark.conf.get("spark.checkpoint.dir")


def test_few_rows_are_numbered_in_few_tasks(spark):
    rows = sized_session(spark, 100 * INPUT_PER_PARTITION).range(1000).select((999 - F.col("id")).alias("v"))
    numbered = number_rows(rows, [F.col("v")], "n")
    assert len(numbered.inputFiles()) < 10
    assert numbered.where("n != v + 1").count() == 0
