"""Reader for CSV exports.

Exports carry a header line, quote text with inner quotes doubled, and
write a null as an empty unquoted field (an empty text is ``""``).  Column
order varies between export jobs, so each file's columns are bound by its
own header, and files that share one are parsed together, with the declared
types in header order.

A text may hold line breaks, so a large file cannot be split at any line.
Its quotes are counted block by block first: a block begins inside a text if
the blocks before it hold an odd number.  Every task then knows where records
start in its own block.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator, Mapping
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Marker given to Spark as the null token.  An unquoted empty field reads
# as this marker and so as null, while a quoted empty field stays an
# empty text.  No export writes the marker itself.
NULL_MARKER = "\u0000<null>\u0000"

# What a piece of text is to its record.
WHOLE, REST, START = 0, 1, 2


def _options(multi_line: bool, mode: str) -> dict[str, str]:
    return {
        "header": "true", "multiLine": str(multi_line).lower(), "quote": '"', "escape": '"', "nullValue": NULL_MARKER, "mode": mode,
    }


def literal(path: str) -> str:
    """``path`` with characters escaped that would otherwise stand for other file names."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def file_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file`` and ``header`` (first line) of each file at ``path`` that has one.

    Each file is opened by a task of its own that stops after the first
    line, so files are not read whole.
    """
    session = spark.newSession()
    # No file is cut, and none shares a partition with another.
    session.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 50))
    session.conf.set("spark.sql.files.openCostInBytes", str(1 << 50))
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.filter(pc.not_equal(pc.utf8_trim_whitespace(batch["header"]), ""))
            if lines.num_rows:
                yield lines.slice(0, 1)
                return

    lines = session.read.text(path).select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("header"))
    return lines.mapInArrow(first, "file string, header string")


def column_names(header: str) -> list[str]:
    """The columns of a header line; those without a name of their own are numbered."""
    names = next(csv.reader([header.lstrip("\ufeff")]))
    return [name if name and name not in names[:i] else f"_c{i}" for i, name in enumerate(names)]


def quoted_records(spark: SparkSession, files: list[str]) -> DataFrame:
    """``record``: the text of each CSV record of ``files``, headers included, which may hold line breaks.

    Blocks of a file are read by different tasks.  Of the records that cross
    a border, the pieces are put together at the end; there are at most two
    in a block.
    """
    lines = spark.read.option("lineSep", "\n").text(files).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value"
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    until_end = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes")).select(
        "file",
        "block",
        ((until_end - F.col("quotes")) % 2 == 1).alias("inside"),
        # A text reaches into this block or out of it.
        ((until_end % 2 == 1) | ((until_end - F.col("quotes")) % 2 == 1)).alias("broken"),
    )
    # One short row for each block of a file.  A shuffle would mix the lines up.
    lines = lines.join(F.broadcast(blocks), ["file", "block"], "left")
    changed = F.raise_error(F.lit("the blocks of a file changed while it was read")).cast("boolean")
    lines = lines.select("file", "block", F.coalesce("inside", changed).alias("inside"), "broken", "value")

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces of records: whole ones, and those that reach into another block."""
        at, waiting, kind, is_open = None, [], WHOLE, False

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = {"file": pa.string(), "block": pa.int64(), "kind": pa.int32(), "record": pa.string()}
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)]
            return pa.RecordBatch.from_arrays(columns, list(types))

        for batch in batches:
            out = []
            odd = pc.equal(pc.bit_wise_and(pc.count_substring(batch["value"], '"'), 1), 1).to_pylist()
            rows = zip(*(batch[c].to_pylist() for c in ("file", "block", "inside", "value")), odd, strict=True)
            for file, block, inside, line, turns in rows:
                if at != (file, block):
                    if waiting:
                        out.append((*at, REST if kind == REST else START, "\n".join(waiting)))
                    at, waiting, is_open = (file, block), [], inside
                    kind = REST if inside else WHOLE
                waiting.append(line)
                is_open ^= turns
                if not is_open:
                    out.append((file, block, kind, "\n".join(waiting)))
                    waiting, kind = [], WHOLE
            if out:
                yield batch_of(out)
        if waiting:
            yield batch_of([(*at, REST if kind == REST else START, "\n".join(waiting))])

    pieces = "file string, block long, kind int, record string"
    whole = lines.mapInArrow(assemble, pieces).where(F.col("kind") == WHOLE).select("record")
    in_order = Window.partitionBy("file").orderBy("block", "kind")
    broken = (
        lines.where("broken").mapInArrow(assemble, pieces).where(F.col("kind") != WHOLE)
        .withColumn("number", F.count_if(F.col("kind") == START).over(in_order))
        .groupBy("file", "number")
        .agg(F.array_sort(F.collect_list(F.struct("block", "kind", "record"))).alias("pieces"))
        .select(F.array_join("pieces.record", "\n").alias("record"))
    )
    # A carriage return before a line break ends the record, not its last field.
    return whole.unionAll(broken).select(F.regexp_replace("record", "\r$", "").alias("record"))


def parsed(records: DataFrame, schema: T.StructType, mode: str) -> DataFrame:
    """CSV ``record`` texts in ``schema``."""
    fields = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(schema))
    row = F.from_csv("record", fields, _options(True, mode))
    return records.select(row.alias("row")).select("row.*").toDF(*schema.names)


def read_csv_exports(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    aliases: Mapping[str, str],
    mode: str = "FAILFAST",
    multi_line: bool = True,
) -> DataFrame:
    """All CSV exports at ``path``, or in a list of files, in the declared ``schema``.

    ``aliases`` names other headings that declared columns may have.  Extra
    columns are ignored; a file that lacks a required one raises
    ``ValueError``.  With the default ``FAILFAST`` mode a value that does
    not fit its declared type fails the job instead of turning into null.

    Texts may hold line breaks, so files are read once more to count quotes.
    ``multi_line=False`` saves that where no text holds one.
    """
    path = path if isinstance(path, str) else [literal(file) for file in path]
    headers = file_headers(spark, path).groupBy("header").agg(F.array_sort(F.collect_list("file")).alias("files"))
    groups = headers.orderBy("header").collect()
    if not groups:
        raise ValueError(f"no CSV export at {path}")
    result = None
    for line, files in groups:
        files = [literal(unquote(file)) for file in files]
        header = column_names(line)
        stored = {f.name: f.name if f.name in header else aliases.get(f.name, f.name) for f in schema}
        missing = [name for name, heading in stored.items() if heading not in header]
        if missing:
            raise ValueError(f"CSV export {files[0]} lacks columns: {missing}")
        types = {stored[f.name]: f.dataType for f in schema}
        in_order = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
        if multi_line:
            records = quoted_records(spark, files).where((F.col("record") != line) & (F.trim("record") != ""))
            part = parsed(records, in_order, mode)
        else:
            part = spark.read.schema(in_order).options(**_options(multi_line, mode)).csv(files)
        part = part.select(*[F.col(f"`{heading}`").alias(name) for name, heading in stored.items()])
        result = result.unionAll(part) if result else part
    return result
