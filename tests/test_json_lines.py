"""JSON-lines parsing: valid, malformed and blank lines, files and ingest."""

from __future__ import annotations

import glob
import json
import os

from pyspark.sql import functions as F

from synscope.plans import json_jobs
from synscope.schemas import FLOW_COLUMNS
from synscope.sources import json_lines as jl
from tests.conftest import data_dir

GOOD = {c: None for c in FLOW_COLUMNS} | {"timestamp": 1772409626, "src_ip": "10.0.0.1", "dst_port": 80}


def _lines(spark, texts):
    return spark.createDataFrame([("f.json", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")


def test_line_kinds(spark):
    texts = [
        json.dumps(GOOD),                                    # 1 valid
        "{'timestamp': 1772409626, 'src_ip': '10.0.0.1'}",   # 2 single quotes: valid
        '{"timestamp": 3L}',                                 # 3 L suffix
        '{"time": datetime(2026, 3, 2)}',                    # 4 unquoted word
        '{"byte_count": "60"}',                              # 5 quoted number
        '{"src_ip": 17}',                                    # 6 number in a text field
        '{"timestamp": 1, "src_ip": "a"',                    # 7 truncated
        "",                                                  # 8 blank
        "   ",                                               # 9 blank
        '{"timestamp": 5, "vendor_ext": "' + "x" * 5000 + '"}',  # 10 extra field: valid
        '{"timestamp": 6} trailing',                         # 11 text after the object
        '  {"timestamp" : 7 , "dst_ip" : "b" }  ',           # 12 extra spaces: valid
    ]
    lines = _lines(spark, texts)
    valid = {r.line_no: r for r in jl.flow_records_from_lines(lines).collect()}
    bad = {r.line_no: r.corrupt_record for r in jl.corrupt_lines(lines).collect()}
    assert sorted(valid) == [1, 2, 10, 12]
    assert sorted(bad) == [3, 4, 5, 6, 7, 11]
    assert bad[5] == texts[4]
    assert valid[1].src_ip == valid[2].src_ip == "10.0.0.1"
    assert valid[1].timestamp == valid[2].timestamp == 1772409626
    assert valid[12].dst_ip == "b" and valid[10].timestamp == 5


def test_one_object_and_nothing_else(spark):
    valid = [
        '{"timestamp":1,"ext":{"src_ip":17}}', """{"timestamp":1,"note":"'time': 5"}""", '{"timestamp":1}\r', '{"timestamp":1}\t', "{}",
    ]
    malformed = [
        '{"src_ip":"a"}]', '{"src_ip":"a","x":NaN}', '{"src_ip":"a"}],[1', '{"timestamp":1,"timestamp":1}', '{"timestamp":true}', '{"timestamp":1e30}',
        '{"timestamp":1}}', '{"timestamp":1} {"timestamp":2}', '{"timestamp":1},{"timestamp":2}', '{"timestamp":1} junk }', '{"time":NaN}',
        '{"timestamp":1.5}', "[1]", "null",
    ]
    lines = _lines(spark, valid + malformed + ["\r"])
    assert [r.line_no for r in jl.flow_records_from_lines(lines).orderBy("line_no").collect()] == list(range(1, len(valid) + 1))
    assert [r.corrupt_record for r in jl.corrupt_lines(lines).orderBy("line_no").collect()] == malformed
    plan = jl.flow_records_from_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_whole_numbers_in_any_notation(spark):
    lines = _lines(spark, ['{"timestamp":12.0,"used":1e3,"dst_port":1.5e1,"src_port":-0}'])
    assert [tuple(r) for r in jl.flow_records_from_lines(lines).select("timestamp", "used", "dst_port", "src_port").collect()] == [(12, 1000, 15, 0)]


def test_every_nonblank_line_once(spark):
    lines = spark.read.parquet(os.path.join(data_dir("odd"), "flow_lines.parquet"))
    total = lines.count()
    n_valid = jl.flow_records_from_lines(lines).count()
    n_bad = jl.corrupt_lines(lines).count()
    n_blank = lines.where("trim(line) = ''").count()
    assert n_valid + n_bad + n_blank == total
    keys = jl.flow_records_from_lines(lines).select("file_name", "line_no").unionByName(
        jl.corrupt_lines(lines).select("file_name", "line_no")
    )
    assert keys.distinct().count() == n_valid + n_bad


def test_file_reader_round_trip(spark, scratch):
    # Made-up flow lines written as two files.
    texts = [json.dumps(GOOD | {"timestamp": 100 + i}) for i in range(5)] + ['{"timestamp": 9L}']
    for k in range(2):
        with open(os.path.join(scratch, f"part-{k}.json"), "w") as fh:
            fh.write("\n".join(texts) + "\n")
    lines = jl.read_line_files(spark, scratch)
    assert lines.count() == 12
    assert sorted(r.line_no for r in lines.where(F.col("file_name").endswith("part-0.json")).collect()) == list(range(1, 7))
    assert jl.flow_records_from_lines(lines).count() == 10
    # Spark rejects queries over raw files that read only the corrupt column,
    # so a data column is selected alongside it.
    direct = jl.read_json_flow_files(spark, scratch).select("timestamp", "_corrupt_record").collect()
    assert sum(r._corrupt_record is None for r in direct) == 10
    assert sum(r._corrupt_record is not None for r in direct) == 2


def test_ingest_is_idempotent(spark, scratch):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flow_lines.parquet"))
    first = sorted(map(str, json_jobs.ingest_partitioned(spark, lines, scratch).collect()))
    second = sorted(map(str, json_jobs.ingest_partitioned(spark, lines, scratch).collect()))
    assert first == second
    assert len(first) == jl.flow_records_from_lines(lines).count()
    assert glob.glob(os.path.join(scratch, "rows", "delivery=2", "status=valid", "event_date=2026-*"))


def test_ingest_keeps_other_files_of_the_day(spark, scratch):
    # Made-up lines of two files that cover the same day.
    def file(name, second):
        texts = [json.dumps(GOOD | {"timestamp": second}), "broken", json.dumps(GOOD | {"timestamp": second * 10**6}), " "]
        return spark.createDataFrame([(name, i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")

    a, b = file("dir/a.json", 1772409626), file("dir/b.json", 1772409627)
    for lines in (a, b, a):
        valid, bad = json_jobs.land_lines(spark, lines, scratch)
    assert sorted((r.file_name, r.line_no, str(r.event_date)) for r in valid.collect()) == [
        (f, n, d) for f in ("dir/a.json", "dir/b.json") for n, d in ((0, "2026-03-02"), (2, "None"))
    ]
    assert sorted((r.file_name, r.line_no, r.corrupt_record) for r in bad.collect()) == [(f, 1, "broken") for f in ("dir/a.json", "dir/b.json")]


def test_a_changed_file_replaces_all_its_rows(spark, scratch):
    # Made-up deliveries: one line moves to another day, a broken one is mended, one disappears.
    text = lambda second: json.dumps(GOOD | {"timestamp": second})
    land = lambda texts, files=None: json_jobs.land_lines(spark, _lines(spark, texts), scratch, files)
    land([text(1772409626), "broken", text(5), "gone"])
    valid, bad = land([text(1772409626 + 86400), text(7), text(5)])
    assert sorted((r.line_no, r.timestamp) for r in valid.collect()) == [(1, 1772409626 + 86400), (2, 7), (3, 5)]
    assert bad.count() == 0
    valid, bad = land([], spark.createDataFrame([("f.json",)], "file_name string"))
    assert valid.count() == bad.count() == 0


def test_ingest_of_blank_lines_alone(spark, scratch):
    got = json_jobs.ingest_partitioned(spark, _lines(spark, ["", " "]), os.path.join(scratch, "table"))
    assert got.count() == 0 and dict(got.dtypes)["event_date"] == "date"


def test_port_fanout_job_matches_batch(spark):
    from synscope.operators import flows as ops

    d = data_dir("sf0.01")
    job = [tuple(r) for r in json_jobs.json_port_fanout_job(spark, d).collect()]
    valid = jl.flow_records_from_lines(spark.read.parquet(os.path.join(d, "flow_lines.parquet")))
    direct = [tuple(r) for r in ops.sort_port_fanout(ops.port_fanout(valid)).collect()]
    assert job == direct


def test_strict_reader_fails_on_malformed_lines(spark, scratch):
    import pytest

    # Made-up files: one clean, one with a single-quoted line.
    with open(os.path.join(scratch, "clean.json"), "w") as fh:
        fh.write(json.dumps(GOOD) + "\n")
    assert jl.read_json_flow_files(spark, os.path.join(scratch, "clean.json"), strict=True).count() == 1
    with open(os.path.join(scratch, "quoted.json"), "w") as fh:
        fh.write("{'timestamp': 1}\n")
    with pytest.raises(Exception):
        jl.read_json_flow_files(spark, os.path.join(scratch, "quoted.json"), strict=True).select("timestamp").collect()
    lenient = jl.read_json_flow_files(spark, os.path.join(scratch, "quoted.json")).select("timestamp").collect()
    assert [r.timestamp for r in lenient] == [1]
