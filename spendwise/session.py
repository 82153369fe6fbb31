"""Session helpers: the shared working folder and size-checked broadcasts."""

from __future__ import annotations

import functools
import hashlib
import tempfile
import uuid
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Largest row count a caller-supplied lookup table may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 256 << 20


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, stream sinks and model artifacts live below it,
    so they survive the loss of any executor.  On a cluster the setting
    must be present.  Only in local mode, where the one machine's disk is
    the shared storage, is a fresh temporary folder named when it is unset.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; name a folder on shared storage for checkpoints and artifacts"
            )
        root = tempfile.mkdtemp(prefix="spendwise-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast for ``df`` only after checking that it is small.

    Meant for cheap-to-compute lookup tables (a calendar, a spend table,
    a saved encoding).  Above ``max_rows`` or ``max_bytes`` of text the table is returned unhinted
    and Spark plans a shuffle join, which adaptive execution may still turn
    into a broadcast from runtime statistics.
    """
    # Counting stops after max_rows + 1 rows, so a large table is not read
    # in full just to learn that it is large.
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if isinstance(f.dataType, StringType)]
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(sum(texts, F.lit(0))), F.lit(0))).first()
    return F.broadcast(df) if size[0] <= max_rows and size[1] <= max_bytes else df


# Code that stored order lines and models depend on.
MODEL_CODE = ("config.py", "session.py", "functions", "operators", "plans", "sources")


@functools.lru_cache(maxsize=1)
def code_fingerprint() -> str:
    """A hash of the source of order-line jobs, so stored results never outlive the code that made them."""
    sources = [s for s in source_files(resources.files(__package__)) if s[0].split("/")[0] in MODEL_CODE]
    if not sources:
        raise RuntimeError(f"the source of {__package__} cannot be read, so stored results cannot be told apart")
    digest = hashlib.sha1()
    for name, content in sorted(sources):
        digest.update(name.encode("utf-8"))
        digest.update(content)
    return digest.hexdigest()[:12]


def source_files(folder: Traversable, prefix: str = "") -> list[tuple[str, bytes]]:
    """Name and content of each Python file below ``folder``, which may lie inside a zip file."""
    found: list[tuple[str, bytes]] = []
    for entry in folder.iterdir():
        if entry.is_dir():
            found += source_files(entry, f"{prefix}{entry.name}/")
        elif entry.name.endswith(".py"):
            found.append((prefix + entry.name, entry.read_bytes()))
    return found


def file_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A hash of the path, length and modification time of every data file below ``paths``.

    The listing comes from Spark's ``binaryFile`` source without reading
    file contents and is folded into one number in Spark, so it costs one
    listing however many files there are.
    """
    digest = hashlib.sha1()
    for path in paths:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(path)
            .select("path", "length", "modificationTime")
        )
        value = files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
        if value is None:
            raise FileNotFoundError(f"no data files at {path}")
        digest.update(f"{path}:{value};".encode("utf-8"))
    return digest.hexdigest()[:16]


def register(spark: SparkSession, registry: str, key: str, path: str) -> None:
    """Record a completely written folder in an append-only registry table."""
    row = spark.createDataFrame([(key, path)], "key string, path string").withColumn(
        "created_at", F.current_timestamp()
    )
    row.write.mode("append").parquet(registry)


def latest_registered(spark: SparkSession, registry: str, key: str) -> str | None:
    """The newest folder registered under ``key``, if any."""
    try:
        rows = spark.read.parquet(registry)
    except AnalysisException:
        return None
    latest = rows.where(F.col("key") == key).orderBy(F.col("created_at").desc()).select("path").first()
    return latest["path"] if latest else None


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of completed work, which is empty before the first."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored_table(spark: SparkSession, kind: str, key: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table stored under ``kind`` and ``key``, written by ``build`` the first time.

    Tables are written once to a new folder below the checkpoint root and
    registered only when complete; they are never overwritten.  Jobs that
    need the same intermediate for the same inputs and code read it
    instead of recomputing it.
    """
    registry = f"{checkpoint_root(spark)}/{kind}/registry"
    path = latest_registered(spark, registry, key)
    if path is None:
        path = new_run_folder(spark, kind)
        build().write.parquet(path)
        register(spark, registry, key, path)
    return spark.read.parquet(path)
