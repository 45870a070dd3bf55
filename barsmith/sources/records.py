"""Keyed records: the Kafka layout ``key, value, topic, partition, offset,
timestamp, timestampType`` and its Parquet twin.

Production reads and writes Kafka through Spark's ``kafka`` source and sink
(package ``spark-sql-kafka-0-10`` matching the Spark and Scala versions).
The Parquet twin has the same columns; it is what tests and replays use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.schemas import FRAME_SCHEMA, RECORD_SCHEMA


def kafka_options(servers: str, topic: str, starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> dict:
    """Options for ``spark.read(Stream).format("kafka")`` on one topic."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_records(spark: SparkSession, path: str | None = None, *, kafka: dict | None = None) -> DataFrame:
    """Batch read of a topic: Kafka when ``kafka`` options are given, else
    the Parquet twin at ``path``."""
    if kafka:
        return spark.read.format("kafka").options(**kafka).load()
    return spark.read.parquet(path)


def read_records_stream(spark: SparkSession, path: str | None = None, *, kafka: dict | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic: Kafka, or new Parquet files under ``path``."""
    if kafka:
        return spark.readStream.format("kafka").options(**kafka).load()
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def to_keyed(df: DataFrame, key: str, value: str) -> DataFrame:
    """Project ``key`` (text) and ``value`` (text) to the binary record pair."""
    return df.select(F.col(key).cast("binary").alias("key"), F.col(value).cast("binary").alias("value"))


def write_by_key(df: DataFrame, path: str, key: str = "key", *, buckets: int = 16, mode: str = "append", order: tuple = ()) -> None:
    """Write ``df`` into one folder per bucket of ``key``, so that a key stays
    in one folder as it does in one topic partition. Several tasks share a
    large bucket, so a hot key doesn't hold up the write. With ``order``, the
    folder's files by name hold its rows in the order of those columns."""
    dealt = df.withColumn("key_bucket", F.pmod(F.hash(F.col(key)), F.lit(buckets)))
    if order:
        dealt = dealt.repartitionByRange("key_bucket", *order).sortWithinPartitions("key_bucket", *order)
    else:
        dealt = dealt.hint("rebalance", "key_bucket")
    dealt.write.mode(mode).partitionBy("key_bucket").parquet(path)


def write_keyed_records(records: DataFrame, path: str | None = None, *, kafka: dict | None = None,
                        topic: str | None = None,
                        mode: str = "append", extra_columns: tuple = ()) -> None:
    """Publish ``key``/``value`` records.

    To Kafka the producer hashes the key, so a symbol stays in one topic
    partition. The Parquet twin keeps it in one folder (``write_by_key``)."""
    cols = ["key", "value", *extra_columns]
    if kafka:
        (records.select(*cols[:2]).write.format("kafka")
         .option("kafka.bootstrap.servers", kafka["kafka.bootstrap.servers"])
         .option("topic", topic).save())
        return
    write_by_key(records.select(*cols), path, mode=mode)


def read_frames(spark: SparkSession, path: str) -> DataFrame:
    """Landed feed frames (one JSON text per row, with gateway and receipt
    time) as a batch table."""
    return spark.read.schema(FRAME_SCHEMA).parquet(path)


def read_frames_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed frames as a stream of new files under ``path``."""
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
