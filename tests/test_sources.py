"""Sources and sinks that can be checked without a broker: Kafka options and
the keyed-record layout of the Parquet twin."""

from pyspark.sql import functions as F

from barsmith.sources import kafka_options, write_keyed_records, write_by_key
from tests.golden import golden_records


def test_kafka_options_name_one_topic_and_its_start():
    opts = kafka_options("broker:9092", "trades_raw", "earliest", max_offsets_per_trigger=1000)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "trades_raw",
                    "startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000"}


def test_keyed_records_keep_each_key_in_one_file(spark, tmp_path):
    out = str(tmp_path / "records")
    write_keyed_records(golden_records(spark), out)
    df = spark.read.parquet(out).selectExpr("key", "input_file_name() AS f")
    per_key = df.groupBy("key").agg(F.countDistinct("f")).collect()
    assert all(r[1] == 1 for r in per_key) and df.count() == 12


def test_a_hot_key_stays_in_one_folder_but_not_in_one_file(spark, tmp_path):
    out, setting = str(tmp_path / "out"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 40_000, 1, 8).selectExpr("CAST(if(id % 2 = 0, 'hot', string(id % 97)) AS BINARY) AS key", "sha2(string(id), 256) AS value")
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")
    try:
        write_by_key(rows, out)
    finally:
        spark.conf.set(setting, before)
    written = spark.read.parquet(out)
    assert written.count() == 40_000
    assert written.groupBy("key").agg(F.countDistinct("key_bucket").alias("n")).where("n > 1").count() == 0
    assert written.where("key = CAST('hot' AS BINARY)").select(F.input_file_name()).distinct().count() > 1
