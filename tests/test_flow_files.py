"""Hourly totals over repeated deliveries, and the profile of files with unknown fields."""

from __future__ import annotations

import json
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from synscope.plans import json_jobs
from tests.conftest import data_dir

LINES = "file_name string, line_no long, line string"


def _table(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _expected(files: dict[str, list[str]]):
    """Totals straight from the texts, for made-up lines that plain JSON can read."""
    sums = defaultdict(lambda: [0, 0, 0])
    for texts in files.values():
        for text in texts:
            try:
                flow = json.loads(text)
            except ValueError:
                continue
            at = flow.get("timestamp")
            total = sums[None if at is None else at - at % 3600, flow.get("dst_ip"), flow.get("protocol")]
            for i, n in enumerate((1, flow.get("packet_count") or 0, flow.get("byte_count") or 0)):
                total[i] += n
    return sorted(((*k, *v) for k, v in sums.items()), key=repr)


def _made_up(rng, n):
    flow = lambda: {"timestamp": rng.choice([None, 3599, 3600, 7300, -1]), "dst_ip": rng.choice(["a", "b", None]), "protocol": rng.choice([6, None]), "byte_count": rng.choice([None, 7])}
    return [rng.choice([json.dumps(flow()), json.dumps(flow()), "broken", ""]) for _ in range(n)]


def _lines(spark, files):
    return spark.createDataFrame([(name, i, t) for name, texts in files.items() for i, t in enumerate(texts, 1)], LINES)


def test_any_order_and_split_of_deliveries_gives_one_table(spark, scratch):
    rng = random.Random(7)
    final = {name: _made_up(rng, 12) for name in "abc"}
    refresh = lambda run, files: json_jobs.refresh_hourly_traffic(spark, _lines(spark, files), os.path.join(scratch, run), spark.createDataFrame([(n,) for n in files], "file_name string"))
    expected = _expected(final)
    assert _table(refresh("at once", final)) == expected
    refresh("in parts", {"c": final["c"], "a": _made_up(rng, 9)})
    refresh("in parts", {"b": final["b"]})
    got = refresh("in parts", {"a": final["a"]})
    assert _table(got) == expected
    assert _table(refresh("in parts", {"a": final["a"]})) == expected  # again, unchanged
    # Without its lines, a file's groups vanish.
    assert _table(refresh("in parts", {"a": []})) == _expected({"b": final["b"], "c": final["c"]})


def test_a_delivery_that_was_not_booked_is_booked_later(spark, scratch):
    rng = random.Random(8)
    files = {name: _made_up(rng, 10) for name in "ab"}
    json_jobs.land_lines(spark, _lines(spark, {"a": files["a"]}), f"{scratch}/lines")  # stopped after landing
    assert _table(json_jobs.refresh_hourly_traffic(spark, _lines(spark, {"b": files["b"]}), scratch)) == _expected(files)


def test_hourly_flows_add_up_to_the_valid_lines(spark):
    total = json_jobs.hourly_traffic_refresh_job(spark, data_dir("sf0.001")).agg(F.sum("flows")).first()[0]
    assert total == json_jobs.json_flow_scan(spark, data_dir("sf0.001")).count()


@pytest.fixture
def files(scratch):
    # Made-up files of a collector that has fields of its own.
    texts = {
        "a.json": ['{"src_ip": "x", "New": 1, "new": null, "a b": [1], "t": true}', "{'src_ip': 5, 'New': 2.5}", "", "  ", '{"x": 1, "x": 2}', '{"o": {"k": 1, "k": 2}}'],
        "b.json": ['{"New": 1e3, "o": {"k": 1}}', "[1]", "3", '{"New": 1L}', "{}", '{"x": 1} {"y": 1}'],
    }
    for name, lines in texts.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.write("\n".join(lines) + "\n")
    return scratch


def test_profile_of_named_files(spark, files):
    found = json_jobs.profile_flow_files(spark, [f"{files}/a.json", f"{files}/b.json"], f"{files}/counts").collect()
    rows = {r["field"]: tuple(r)[1:] for r in found}
    assert len(rows) == len(found) == 18 + 5
    assert rows["src_ip"] == (True, 2, 0, 1, 1, 0) and rows["dst_ip"] == (True, 0, 0, 0, 0, 0)
    assert rows["New"] == (False, 3, 0, 3, 0, 0) and rows["new"] == (False, 1, 1, 0, 0, 0)
    assert rows["a b"] == rows["t"] == rows["o"] == (False, 1, 0, 0, 0, 1)
    counts = {os.path.basename(r["file_name"]): tuple(r)[1:] for r in spark.read.parquet(f"{files}/counts").collect()}
    assert counts == {"a.json": (2, 2, 2), "b.json": (2, 0, 4)}


def test_profile_matches_a_plain_parser(spark):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.001"), "flow_lines.parquet")).where("line NOT LIKE \"%'%\"")
    counts = Counter()
    for (text,) in lines.select("line").collect():
        try:
            flow = json.loads(text)
        except ValueError:
            continue
        for name, value in flow.items():
            kind = "nulls" if value is None else "texts" if isinstance(value, str) else "numbers" if type(value) in (int, float) else "others"
            counts[name, kind] += 1
    found = json_jobs.profile_fields(lines).where("records > 0").collect()
    assert {(r["field"], k): r[k] for r in found for k in ("nulls", "numbers", "texts", "others") if r[k]} == counts
