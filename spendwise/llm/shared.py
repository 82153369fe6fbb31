"""Helpers that the text operators share: stored intermediates, hot keys and Arrow passes over texts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwise.session import new_run_folder
from spendwise.sources.tables import table_path

# A key value is hot when it holds more than this share of the rows, so at most 1,000 values are.
HOT_SHARE = 0.001


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` below ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    It is then computed once however often it is used, and the loss of an
    executor does not repeat the work before it.
    """
    path = new_run_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def salt_count(spark: SparkSession) -> int:
    """How many parts a hot key is split into: as many as a shuffle has partitions."""
    return max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def hot_values(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Values of ``key`` that hold more than ``share`` of the rows: at most ``1 / share`` of them."""
    least = max(1, math.floor(share * df.count()))
    return [r[0] for r in df.groupBy(key).count().where((F.col("count") > least) & F.col(key).isNotNull()).collect()]


def salt(is_hot: Column, spread_by: Column, salts: int) -> Column:
    """0 for ordinary keys; for hot keys one of ``salts`` numbers, chosen by ``spread_by``."""
    return F.when(is_hot, F.pmod(F.xxhash64(spread_by), F.lit(salts))).otherwise(F.lit(0)).cast("int")


def join_salted(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, hot: list, how: str = "left") -> DataFrame:
    """Join ``rows`` with ``lookup`` (one row for each ``key``) without sending a hot key to one task.

    Rows of a hot key are dealt over several tasks by ``spread_by``, and the
    one lookup row of that key is copied to each of them.  Null keys match
    nothing and are dealt out too.
    """
    salts = salt_count(rows.sparkSession)
    is_hot = F.col(key).isin(hot) | F.col(key).isNull()
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return (
        rows.withColumn("_salt", salt(is_hot, F.col(spread_by), salts))
        .join(lookup.withColumn("_salt", F.explode(parts)), [key, "_salt"], how)
        .drop("_salt")
    )


def sampled(rows: DataFrame, per: str, most: int, seed: int = 42) -> DataFrame:
    """About ``most`` rows of each value of ``per`` (all, if it has fewer), the same ones every time.

    Needs a ``doc_id`` column; null values of ``per`` are left out.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(per).count().collect() if r[0] is not None}
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for value, n in counts.items() for x in (value, min(1.0, most / n))])
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1_000_000)) / 1_000_000
    return rows.where(F.col(per).isNotNull() & (draw < share[F.col(per)]))


def labelled_texts(docs: DataFrame, labels: DataFrame, per: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and label ``per`` of about ``most`` labelled documents of each label.

    The labels are sampled first.  The sample is small enough to broadcast,
    so the texts stay where they are.
    """
    sample = sampled(labels.select("doc_id", per), per, most)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def map_texts(
    df: DataFrame, work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str, batch_rows: int = 2000
) -> DataFrame:
    """Run ``work`` over the rows of ``df`` as plain tuples, in Arrow batches.

    ``work`` gets one iterator over a whole partition and yields output
    tuples, so it holds one input batch and ``batch_rows`` results at a time.
    """
    arrow = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in (part.split() for part in schema.split(","))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    yield from zip(*(column.to_pylist() for column in batch.slice(start, 256).columns), strict=True)

        waiting: list[tuple] = []
        for row in work(rows()):
            waiting.append(row)
            if len(waiting) >= batch_rows:
                yield _batch(waiting, arrow)
                waiting = []
        if waiting:
            yield _batch(waiting, arrow)

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def keep_rows(df: DataFrame, text_column: str, decide: Callable[[], Callable[[str | None], bool]]) -> DataFrame:
    """The rows of ``df``, all columns unchanged, whose text passes a test.

    ``decide`` is called once in each task and returns the test.
    """
    at = df.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keeps = decide()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield part.filter(pa.array([keeps(text) for text in part.column(at).to_pylist()], pa.bool_()))

    return df.mapInArrow(run, df.schema)


_ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "array<long>": pa.list_(pa.int64()),
}
