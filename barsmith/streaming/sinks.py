"""Idempotent micro-batch sinks for ``foreachBatch``."""

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.bars import encode_bars
from barsmith.sources import write_by_key

BATCH = "batch_id"


class BatchFolder:
    """Append-only table: each micro-batch lands in ``<path>/batch_id=<n>``,
    written with overwrite, so a replayed batch replaces its own files."""

    def __init__(self, path: str, partition_key: str | None = None):
        self.path = path
        self.partition_key = partition_key

    def path_of(self, batch_id: int) -> str:
        return os.path.join(self.path, f"{BATCH}={batch_id}")

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = self.path_of(batch_id)
        if self.partition_key:
            write_by_key(df, path, self.partition_key, mode="overwrite")
        else:
            df.write.mode("overwrite").parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


class UpsertTable(BatchFolder):
    """Table keyed by ``keys``: each micro-batch lands its changed rows; the
    current table is the latest row per key across batches (merge on read).
    Of two rows of a key, the one greater in the columns ``newest`` wins, then
    the later batch.

    ``compact`` folds all micro-batches so far into few files beside the table,
    in ``<path>_compacted``. Readers then open those and later micro-batches
    only. Folded batches stay on disk; nothing reads them any more."""

    def __init__(self, path: str, keys: tuple, newest: tuple = ()):
        super().__init__(path)
        self.keys, self.newest = tuple(keys), (*newest, BATCH)

    def append(self, df: DataFrame) -> None:
        """Rows that come after all micro-batches so far, such as corrections
        once the stream has stopped."""
        last = df.sparkSession.read.parquet(self.path).agg(F.max(BATCH)).first()[0]
        self.write(df, last + 1)

    def _last_compaction(self, spark: SparkSession) -> Row | None:
        try:
            done = spark.read.schema("upto int, folder string").parquet(f"{self.path}_compacted/done")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return done.orderBy(F.desc("upto")).first()

    def compact(self, spark: SparkSession) -> None:
        """Fold the micro-batches so far. Run it while the stream is stopped.

        Readers learn of the new files by one row that is written last, so a
        compaction that fails half-way changes nothing for them."""
        last, done = spark.read.parquet(self.path).agg(F.max(BATCH)).first()[0], self._last_compaction(spark)
        if last is None or (done and done.upto == last):
            return
        folder = uuid.uuid4().hex
        self.read(spark).hint("rebalance").write.parquet(f"{self.path}_compacted/{folder}")
        told = spark.createDataFrame([(last, folder)], "upto int, folder string")
        told.coalesce(1).write.mode("append").parquet(f"{self.path}_compacted/done")

    def read(self, spark: SparkSession) -> DataFrame:
        log, done = spark.read.parquet(self.path), self._last_compaction(spark)
        if done:
            folded = spark.read.parquet(f"{self.path}_compacted/{done.folder}").withColumn(BATCH, F.lit(done.upto))
            log = folded.unionByName(log.where(F.col(BATCH) > done.upto))
        cols = [c for c in log.columns if c not in self.keys and c != BATCH]
        latest = log.groupBy(*self.keys).agg(*[F.max_by(c, F.struct(*self.newest)).alias(c) for c in cols])
        return latest.select(*[c for c in log.columns if c != BATCH])


class KafkaTopic:
    """Keyed records of each micro-batch produced to a Kafka topic (at least
    once: a replayed batch is produced again). Same interface as
    ``BatchFolder`` for the publishing jobs."""

    def __init__(self, servers: str, topic: str):
        self.servers, self.topic = servers, topic

    def write(self, df: DataFrame, batch_id: int) -> None:
        (df.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", self.servers).option("topic", self.topic).save())


def publish_bar_batch(bars: DataFrame, batch_id: int, table: BatchFolder, records) -> None:
    """Land a batch of bars and publish them as keyed JSON records. Empty
    batches write nothing."""
    bars = bars.persist()
    try:
        if not bars.isEmpty():
            table.write(bars, batch_id)
            records.write(encode_bars(bars).select("key", "value"), batch_id)
    finally:
        bars.unpersist()
