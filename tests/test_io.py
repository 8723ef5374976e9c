"""Sources and sinks: round trips through files, tables and an in-process database."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from roomfit.plans.transit import hop_annotation_from_csv
from roomfit.sources import csv_files, feeds, tables


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_read_csv_inferred_handles_na_crlf_dots_and_exponents(spark):
    folder = _tmp()
    # Made-up rows: a dotted header, CRLF line ends, NA and empty fields, exponent notation, non-ASCII text.
    with open(os.path.join(folder, "audit.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("room_id,room_id.block,mobiles.dx_price,judge\r\n")
        fh.write("1,北门,2.00E+03,ok\r\n")
        fh.write("2,Lixin,NA,\r\n")
    df = csv_files.read_csv_inferred(spark, folder)
    rows = df.orderBy("room_id").collect()
    assert df.schema["mobiles.dx_price"].dataType.simpleString() == "double"
    assert rows[0]["mobiles.dx_price"] == 2000.0 and rows[0]["room_id.block"] == "北门"
    assert rows[1]["mobiles.dx_price"] is None and rows[1]["judge"] is None


def test_read_csv_named_without_header(spark):
    folder = _tmp()
    with open(os.path.join(folder, "hops.csv"), "w", encoding="utf-8") as fh:
        fh.write("1,2,5\n2,1,6\n")
    df = csv_files.read_csv_named(spark, folder, "sub1 bigint, sub2 bigint, nums int")
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2, 5), (2, 1, 6)]


def test_null_token_round_trip(spark):
    out = os.path.join(_tmp(), "out")
    df = spark.createDataFrame([(1, None, "a"), (2, 3, None)], "id int, n int, s string")
    csv_files.write_csv_null_token(df, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{out}/part-*")))
    assert "NA" in text and text.splitlines()[0] == "id,n,s"
    back = spark.read.option("header", True).option("nullValue", "NA").schema("id int, n int, s string").csv(out)
    assert sorted(tuple(r) for r in back.collect()) == [(1, None, "a"), (2, 3, None)]


def test_single_csv_replaces_folder(spark):
    out = _tmp()
    with open(os.path.join(out, "old.txt"), "w") as fh:
        fh.write("made up for the test\n")
    df = spark.range(50).select(F.col("id"), F.concat_ws(",", F.lit("a"), F.col("id").cast("string")).alias("v"))
    csv_files.write_single_csv(df.repartition(4), out)
    data_files = [p for p in os.listdir(out) if p.startswith("part-")]
    assert len(data_files) == 1 and not os.path.exists(os.path.join(out, "old.txt"))
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 50 and back.where(F.col("v") == "a,7").count() == 1


def test_feed_ingest_splits_at_every_comma_and_types_fields(spark):
    src, loc = _tmp(), os.path.join(_tmp(), "table")
    spec = feeds.FeedSpec(
        "feed_test_" + uuid.uuid4().hex[:8],
        "test feed",
        (("id", "BIGINT", "id"), ("name", "STRING", "name"), ("price", "DOUBLE", "price"), ("gps", "DOUBLE", "gps"), ("dt", "DATE", "day")),
    )
    # Made-up lines: a comma inside a value, a short row, a quote character, exponent and text in
    # numeric fields, a repeated header line, non-ASCII text and leading spaces.
    lines = [
        "id,name,price,gps,dt",
        "1,Northgate Estates, Ltd,5.24E+04,2019-08-01",
        "2,北苑,35%,116.1,2019/08/01",
        "3,\"quoted\",,116.2,116.3,20190801",
        "id,name,price,gps,dt",
        "+4, spaced ,1.5,x,2019-02-30",
        "99999999999999999999,short",
    ]
    with open(os.path.join(src, "feed.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = feeds.ingest_feed(spark, spec, src, loc)
    rows = sorted((tuple(r) for r in df.collect()), key=str)
    expected = sorted(
        [
            (1, "Northgate Estates", None, 52400.0, dt.date(2019, 8, 1)),
            (2, "北苑", None, 116.1, None),
            (3, '"quoted"', None, 116.2, None),
            (None, "name", None, None, None),
            (4, " spaced ", 1.5, None, None),
            (None, "short", None, None, None),
        ],
        key=str,
    )
    assert rows == expected
    retyped = feeds.retype_columns(spark, spec, {"gps": "string"})
    gps = sorted((r.gps for r in spark.table(retyped.name).collect()), key=str)
    assert gps == sorted(["5.24E+04", "116.1", "116.2", "gps", "x", None], key=str)
    assert os.listdir(loc)
    feeds.drop_feed(spark, spec)
    assert os.listdir(loc), "dropping the feed keeps its files"


def test_replace_partition_is_repeatable_and_clears_empty_days(spark):
    table = "matches_" + uuid.uuid4().hex[:8]
    loc = os.path.join(_tmp(), table)
    day1 = spark.createDataFrame([(1, "a", "2024-01-31 08:00:00")], "room_id bigint, mobiles string, created_at string")
    day2 = spark.createDataFrame([(2, "b", "2024-02-01 08:00:00")], "room_id bigint, mobiles string, created_at string")
    tables.replace_partition(spark, day1, table, "run_date", "2024-01-31", loc)
    for _ in range(2):
        tables.replace_partition(spark, day2, table, "run_date", "2024-02-01", loc)
    assert sorted(r.room_id for r in spark.table(table).collect()) == [1, 2]
    tables.replace_partition(spark, day2.limit(0), table, "run_date", "2024-02-01", loc)
    rows = spark.table(table).collect()
    assert [(r.room_id, r.run_date) for r in rows] == [(1, dt.date(2024, 1, 31))]


def test_spread_input_only_widens_narrow_inputs(spark):
    from roomfit.session import spread_input

    narrow = spark.range(100).coalesce(1)
    assert spread_input(narrow).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread_input(wide).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism * 2
    assert sorted(r.id for r in spread_input(narrow).collect()) == list(range(100))


def test_work_dir_comes_from_the_session(spark):
    from roomfit.session import scratch_path, work_dir

    assert work_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_hop_annotation_is_published_as_csv_with_na(spark, sf001):
    from roomfit.plans import transit

    out = os.path.join(_tmp(), "hop_annotation")
    result = transit.hop_annotation(spark, sf001, out_path=out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == result.columns and back.count() == result.count()
    missing = result.where(F.col("subs_num").isNull()).count()
    assert back.where(F.col("subs_num") == "NA").count() == missing > 0


def test_matches_are_annotated_from_files_without_loss(spark):
    folder, out = _tmp(), os.path.join(_tmp(), "out")
    paths = [os.path.join(folder, name) for name in ("matches.csv", "stations.csv", "hops.csv")]
    # Made-up matches, stations and stop counts: names of digits, spaces, quotes, commas and line breaks; one station lies in another city.
    texts = ["007", " outer spaces ", 'a "quoted", word', "two\nlines\r\nand a third\rfourth", "中文", "\\ back\\slash\\", "'", "#1"]
    quoted = ['"' + t.replace('"', '""') + '"' for t in texts]
    files = [
        "room_id,mobile,block,poiblock1,app_poiblock1,plan_months,judge\n" + "".join(f"{i},0{i}38,007,{q},NA,2.00E+03,{q}\n" for i, q in enumerate(quoted)) + '9,NA,"",Far,,,""\n',
        "a,b,c,d,e,f,g,h,i\n" + "".join(f"{i},X,{q},NA,,open,1,NA,NA\n" for i, q in enumerate(quoted)) + "50,Y,Far,NA,,open,1,NA,NA\n",
        "".join(f"0,{i},{i + 3}\n" for i in range(1, 7)),
    ]
    for path, text in zip(paths, files):
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    rows = hop_annotation_from_csv(spark, *paths, out, "X").orderBy("room_id").collect()
    assert [(r.mobile, r.poiblock1, r.judge, r.plan_months) for r in rows[:-1]] == [(f"0{i}38", t, t, 2000.0) for i, t in enumerate(texts)]
    assert [(r.subs_num, r.hop_status) for r in rows] == [(0, "same"), *[(i + 3, "forward") for i in range(1, 7)], (None, "unknown_pair"), (None, "unknown_origin")]
    assert (rows[-1].mobile, rows[-1].block, rows[-1].judge) == (None, None, None)
    raw = "".join(open(p, encoding="utf-8", newline="").read() for p in sorted(glob.glob(f"{out}/part-*")))
    assert raw.startswith("room_id,mobile,block,") and "NA,NA,Far,NA,NA,NA,NA,unknown_origin" in raw


def test_inferred_columns_keep_quoted_line_breaks(spark):
    folder = _tmp()
    with open(os.path.join(folder, "notes.csv"), "w", encoding="utf-8") as fh:
        fh.write('id,note\n1,"first\nsecond"\n2,NA\n')
    assert [tuple(r) for r in csv_files.read_csv_inferred(spark, folder).orderBy("id").collect()] == [(1, "first\nsecond"), (2, None)]
