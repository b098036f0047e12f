"""Ingest of raw log text: which lines are kept and how fields are typed."""

from __future__ import annotations

import re

from adtrail.schema import LOG_COLUMNS
from adtrail.sinks import write_log, write_log_partitioned
from adtrail.sources.dictionaries import app_dictionary_entries, rejected_dictionary_lines
from adtrail.sources.log import parse_log_lines, read_log, rejected_records
from helpers import dictionary_lines, log_line


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_line_rules(spark):
    full = log_line({"sessionid": "s1", "requestmode": "+5", "adprice": "1e3", "pw": " 1", "channelid": "c"})
    lines = [
        "",                                       # empty: dropped
        ",".join([""] * 84),                      # 84 fields: dropped
        ",".join([""] * 85),                      # exactly 84 commas: kept, all empty
        full,                                     # 85 fields
        full + ",extra",                          # 86 fields: kept, last ignored
        full.replace("s1", '"a,b"', 1),           # a quoted comma shifts later fields
        log_line({"sessionid": "s2", "advertisersid": "abc", "adorderid": "1.5", "adcreativeid": "2147483648",
                  "adprice": "abc", "mediatype": "1\r"}),
    ]
    typed = parse_log_lines(_lines(spark, lines))
    assert typed.columns == LOG_COLUMNS
    rows = typed.collect()
    assert len(rows) == 5
    blank, plain, extra, quoted, bad = rows
    assert blank.sessionid == "" and blank.requestmode == 0 and blank.adprice == 0.0
    assert plain.requestmode == 5 and plain.adprice == 1000.0 and plain.pw == 0 and plain.channelid == "c"
    assert extra.channelid == "c" and extra.mediatype == 0
    assert quoted.sessionid == '"a' and quoted.advertisersid == 0
    assert (bad.advertisersid, bad.adorderid, bad.adcreativeid, bad.adprice, bad.mediatype) == (0, 0, 0, 0.0, 0)
    rejected = sorted((r.value, r.field_count) for r in rejected_records(_lines(spark, lines)).collect())
    assert rejected == [("", 1), (",".join([""] * 84), 84)]


def test_parquet_round_trip(spark, scratch_dir):
    typed = parse_log_lines(_lines(spark, [log_line({"sessionid": "s", "provincename": "P", "cityname": "C"})]))
    write_log(typed, f"{scratch_dir}/flat", "gzip")
    write_log_partitioned(typed, f"{scratch_dir}/parts", "snappy")
    assert read_log(spark, f"{scratch_dir}/flat").collect() == typed.collect()
    back = read_log(spark, f"{scratch_dir}/parts").where("provincename = 'P' and cityname = 'C'")
    assert back.count() == 1


def test_dictionary_last_line_wins(spark):
    lines = ["1\tOld\t\t\ta1", "short\tline", "", "2\tNew, Inc\t\t\ta1\textra", "3\t\t\t\ta2", "4\tX\t\t\t"]
    d = dictionary_lines(spark, lines)
    assert sorted(tuple(r) for r in app_dictionary_entries(d).collect()) == [("", "X"), ("a1", "New, Inc"), ("a2", "")]
    assert sorted(tuple(r) for r in rejected_dictionary_lines(d).collect()) == [
        (1, "1\tOld\t\t\ta1", "superseded"), (2, "short\tline", "short"), (3, "", "short")]


def test_partition_pruning_on_province(spark, scratch_dir):
    rows = [log_line({"sessionid": f"s{i}", "provincename": p, "cityname": "C"}) for i, p in enumerate("ABCA")]
    write_log_partitioned(parse_log_lines(_lines(spark, rows)), f"{scratch_dir}/parts")
    df = read_log(spark, f"{scratch_dir}/parts").where("provincename = 'A'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The condition on the folder's province is decided before any file is opened.
    assert re.search(r"PartitionFilters: \[[^\]]*provincename#\d+[^\]]* = A\)", plan)
    assert df.count() == 2


def test_dictionary_text_files_follow_file_order(spark, scratch_dir):
    from adtrail.sources.dictionaries import read_app_dictionary_text
    with open(f"{scratch_dir}/a.txt", "w") as f:
        f.write("1\tFirst\t\t\ta1\n" + "".join(f"{i}\tFiller\t\t\tz{i}\n" for i in range(2000)))
    with open(f"{scratch_dir}/b.txt", "w") as f:
        f.write("2\tSecond\t\t\ta1\n")
    lines = read_app_dictionary_text(spark, f"{scratch_dir}/*.txt")
    names = {r.appid: r.app_name for r in app_dictionary_entries(lines).collect()}
    assert names["a1"] == "Second"
    assert sorted(r.line for r in rejected_dictionary_lines(lines).collect()) == ["1\tFirst\t\t\ta1"]


def test_compressed_text_input(spark, scratch_dir):
    import bz2

    from adtrail.sources.log import read_log_text
    lines = [log_line({"sessionid": f"s{i}", "requestmode": "1"}) for i in range(5)] + ["short,line"]
    with bz2.open(f"{scratch_dir}/log.bz2", "wt", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    raw = read_log_text(spark, f"{scratch_dir}/log.bz2")
    typed = parse_log_lines(raw)
    assert sorted(r.sessionid for r in typed.collect()) == [f"s{i}" for i in range(5)]
    assert [r.value for r in rejected_records(raw).collect()] == ["short,line"]
