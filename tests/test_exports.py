"""CSV export reader: binding by header name, quoting, nulls and failures.

The lines below are made up for the test, including deliberately awkward
text (quotes, commas, a line break, a no-break space).
"""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendwise.sources import exports, tables

HEADER = [
    "gmv", "order_payment_type", "product_analytic_sub_category", "fsn_id", "order_date", "order_id",
    "order_item_id", "units", "deliverybdays", "deliverycdays", "sla", "cust_id", "pincode",
    "product_analytic_super_category", "product_analytic_category", "product_analytic_vertical",
    "product_mrp", "product_procurement_sla", "unused_extra",
]


def _write(folder, header, lines, name="part-0.csv"):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for line in lines:
            f.write(line + "\n")


LINE_1 = ('"1,299","COD ","HomeAudio","P1","2016-01-15 10:00:00",1,2,1,"\\N","\\N",3,-7,"560001",'
          '"Electronics","Audio","Say ""hi""",1299.0,5,"x"')
LINE_2 = ('"","Prepaid","CameraAccessory","P2",,3,4,,"1","2",,,,"Electronics","Camera","line\nbreak",,,""')
LINE_3 = '" 12 ","prepaid","GamingAccessory","P3","2016-02-30",5,6,2,,,0,9,"000001","E","G","Pad ",0.5,-1,'


def test_reads_by_header_name(spark, tables_dir):
    _write(f"{tables_dir}/csv", HEADER, [LINE_1, LINE_2, LINE_3])
    rows = sorted(tables.read_order_lines_csv(spark, f"{tables_dir}/csv").collect(), key=lambda r: r.order_id)
    df = tables.read_order_lines_csv(spark, f"{tables_dir}/csv")
    assert df.columns == list(tables.ORDER_LINE_COLUMNS)
    first, second, third = rows
    assert first.gmv == "1,299" and first.payment_type == "COD " and first.cust_id == -7
    assert first.product_analytic_vertical == 'Say "hi"' and first.product_mrp == 1299.0
    assert second.gmv == "" and second.order_date is None and second.units is None and second.sla is None
    assert second.product_analytic_vertical == "line\nbreak" and second.pincode is None
    assert third.gmv == " 12 " and third.product_analytic_vertical == "Pad " and third.deliverybdays is None


def test_each_file_has_its_own_header(spark, tables_dir):
    _write(f"{tables_dir}/two kinds", HEADER, [LINE_1])
    other = ["s1_fact.order_payment_type" if h == "order_payment_type" else h for h in reversed(HEADER[:-1])]
    _write(
        f"{tables_dir}/two kinds", [f'"{h}"' for h in other],
        ['5,1299.0,"Tripod","Camera","Electronics","560001",12,3,"1","1",1,8,7,"2016-01-16","P9","HomeAudio","Prepaid","70"'],
        "part-1.csv",
    )
    for multi_line in (True, False):
        rows = tables.read_order_lines_csv(spark, f"{tables_dir}/two kinds", multi_line=multi_line).collect()
        found = {r.fsn_id: (r.payment_type, r.gmv, r.order_item_id, r.product_mrp) for r in rows}
        assert found == {"P1": ("COD ", "1,299", 2, 1299.0), "P9": ("Prepaid", "70", 8, 1299.0)}


def test_large_file_is_split_where_texts_hold_no_line_breaks(spark, tables_dir):
    _write(f"{tables_dir}/large", HEADER, [LINE_1] * 3000)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        lines = tables.read_order_lines_csv(spark, f"{tables_dir}/large", multi_line=False)
        tasks = lines.select(F.spark_partition_id()).distinct().count()
        assert tasks > 1 and lines.count() == 3000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


@pytest.mark.parametrize("block", ["700", "20k", "100m"])
def test_large_file_with_line_breaks_in_texts(spark, tables_dir, block):
    """Made-up lines full of quotes and line breaks; some texts are longer than a block."""
    pick = random.Random(7)
    parts = ["x", '"', "\n", "\r\n", ",", "é", " "]
    texts = ["".join(pick.choices(parts, k=pick.choice([0, 3, 12, 12, 900]))) for _ in range(400)]
    with open(f"{tables_dir}/lines.csv", "w", encoding="utf-8", newline="") as f:
        f.write("text,n\r\n" + "".join('"{}",{}\r\n'.format(t.replace('"', '""'), i) for i, t in enumerate(texts)))
    schema = T.StructType([T.StructField("n", T.IntegerType()), T.StructField("text", T.StringType())])
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        found = exports.read_csv_exports(spark, f"{tables_dir}/lines.csv", schema, {})
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.n, r.text) for r in rows) == list(enumerate(texts))
    assert (len({r.task for r in rows}) > 3) == (block != "100m")


def test_missing_column_fails(spark, tables_dir):
    header = [h for h in HEADER if h != "sla"]
    _write(f"{tables_dir}/csv", header, [])
    with pytest.raises(ValueError, match="sla"):
        tables.read_order_lines_csv(spark, f"{tables_dir}/csv")


def test_round_trip_of_real_table(spark, sf0001, tables_dir):
    raw = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    def field(f):
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            return F.coalesce(F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"')), F.lit(""))
        return F.coalesce(c.cast("string"), F.lit(""))

    fields = list(reversed(raw.schema.fields))
    lines = raw.select(F.concat_ws(",", *[field(f) for f in fields]).alias("value"))
    header = spark.createDataFrame([(",".join(f.name for f in fields),)], "value string")
    header.union(lines).coalesce(1).write.text(f"{tables_dir}/export")
    back = tables.read_order_lines_csv(spark, f"{tables_dir}/export")
    original = tables.read_order_lines(spark, sf0001)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
