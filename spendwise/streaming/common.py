"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendwise.session import read_log
from spendwise.sources.tables import rename_payment_column, stored_schema

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGELOG_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


@dataclass(frozen=True)
class StreamOptions:
    """How a stream is triggered.

    ``available_now`` processes everything present and stops, which suits
    scheduled runs; otherwise the query runs every ``interval``.
    """

    max_files_per_trigger: int | None = None
    available_now: bool = True
    interval: str = "1 minute"
    # Salts of the first de-duplication level (see distinct_stream); 1
    # de-duplicates in one level.
    dedup_salts: int = 16


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB rather than on the JVM heap.

    De-duplication over the whole history keeps one entry per distinct
    line; RocksDB spills it to local disk and checkpoints changes.  The
    provider is fixed by a query's first run, so this only affects new
    checkpoints.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
        # Checkpoint only the changes of each batch, not whole snapshots.
        spark.conf.set(CHANGELOG_KEY, "true")


ROW_TAG = "_row_tag"


def read_stream(spark: SparkSession, path: str, schema: T.StructType, options: StreamOptions, fmt: str = "parquet") -> DataFrame:
    """Stream files at ``path`` with a declared schema.

    Each row gets ``_row_tag``, a hash of its file and position in the
    file, which is the same whenever the row is read again.  Parquet files
    that are there at the start must have all declared columns, or
    ``ValueError`` is raised.
    """
    stored = schema
    if fmt == "parquet":
        try:
            stored = stored_schema(spark.read.parquet(path).columns, path, schema)
        except AnalysisException as error:
            # Nothing has arrived yet.
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
    reader = spark.readStream.schema(stored).format(fmt)
    if options.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", options.max_files_per_trigger)
    df = reader.load(path)
    position = F.col("_metadata.row_index") if fmt == "parquet" else F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    df = df.withColumn(ROW_TAG, F.xxhash64(F.col("_metadata.file_path"), position))
    return rename_payment_column(df.toDF(*schema.names, ROW_TAG))


def distinct_stream(df: DataFrame, keys: list[str], salts: int) -> DataFrame:
    """Keep the first row of every distinct ``keys`` value, over the whole stream.

    Streaming de-duplication sends all rows of one key to one state task
    and has no map-side step.  To keep one very frequent key (a line
    copied many times) from loading a single task, rows are first
    de-duplicated on the key and a salt taken from their ``_row_tag``,
    which spreads the copies over ``salts`` tasks; the second level then
    sees at most ``salts`` rows of any key, ever.  No watermark is used,
    so a repeat is recognised however late it arrives.
    """
    if salts <= 1:
        return df.dropDuplicates(keys)
    salted = df.withColumn("_salt", F.pmod(F.col(ROW_TAG), F.lit(salts)))
    return salted.dropDuplicates([*keys, "_salt"]).dropDuplicates(keys).drop("_salt")


def start(writer, options: StreamOptions) -> StreamingQuery:
    if options.available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=options.interval)
    return writer.start()


def parquet_sink(df: DataFrame, path: str, checkpoint: str, options: StreamOptions, name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log makes it exactly-once."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    return start(writer, options)


PARTS = "number long, part string"


def appended_parts(spark: SparkSession, path: str) -> DataFrame:
    """The complete ``part`` of the table at ``path`` that each micro-batch ``number`` wrote."""
    return read_log(spark, f"{path}/parts", PARTS)


def append_once(spark: SparkSession, path: str, number: int, rows: DataFrame) -> None:
    """Append the ``rows`` of a micro-batch, unless an earlier run of the same batch has done so.

    A part counts once it is named in the table of parts, so a run that
    breaks off leaves nothing behind that counts.
    """
    if appended_parts(spark, path).where(F.col("number") == number).isEmpty():
        part = f"part-{uuid.uuid4().hex}"
        rows.write.parquet(f"{path}/rows/part={part}")
        spark.createDataFrame([(number, part)], PARTS).coalesce(1).write.mode("append").parquet(f"{path}/parts")


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """All rows of complete parts."""
    complete = F.broadcast(appended_parts(spark, path).select("part"))
    return spark.read.parquet(f"{path}/rows").join(complete, "part", "left_semi").drop("part")


def versioned_sink(df: DataFrame, path: str, checkpoint: str, options: StreamOptions) -> StreamingQuery:
    """Append each micro-batch's updated aggregate rows, tagged with the batch id.

    The aggregate runs in update mode, so a batch writes only the groups
    it changed.  Rows are never overwritten; the current value of a group
    is its row from the latest batch (see :func:`latest_versions`).  A
    batch replayed after a failure appends identical rows, which the
    reader collapses.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    writer = df.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, options)


def latest_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of a versioned table: per key, the row of the latest batch.

    Should a replayed batch have written a row twice with different last
    digits of a sum, the tie is broken on the values, so the result is
    the same on every read.
    """
    versions = spark.read.parquet(path)
    values = [c for c in versions.columns if c not in (*keys, "_batch_id")]
    latest = Window.partitionBy(*keys).orderBy(F.col("_batch_id").desc(), *[F.col(c).desc() for c in values])
    return (
        versions.withColumn("_rank", F.row_number().over(latest))
        .where(F.col("_rank") == 1)
        .drop("_rank", "_batch_id")
    )
