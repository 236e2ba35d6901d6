"""Graph operators on a small hand-checked call graph and against brute force."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from synscope.operators import graph as g
from synscope.plans import graph_jobs
from tests.conftest import data_dir

# A graph for these tests with a cycle (11, 12, 13), a loop at 14, parallel edges
# from 15 to 11, a sink (16) and a vertex without edges (17): id, carrier, age.
PEOPLE = [(11, "north", 31), (12, "south", 44), (13, "north", 27), (14, "south", 60), (15, "north", 52), (16, None, 19), (17, "south", None)]
CALLS = [(11, 12, 6), (12, 13, 1), (13, 11, 9), (14, 14, 2), (15, 11, 3), (15, 11, 7), (14, 16, 1), (12, 16, 8)]


@pytest.fixture
def small(spark):
    subs = spark.createDataFrame(
        [(i, f"n{i}", c, "F", a) for i, c, a in PEOPLE], "sub_id long, name string, carrier string, gender string, age int"
    )
    links = spark.createDataFrame(CALLS, "caller long, callee long, calls int")
    return subs, links


def test_small_graph(spark, small):
    subs, links = small
    v, e = g.resolve_vertices(subs, links), g.call_graph_edges(links)
    size = g.graph_size(subs, links).first()
    assert (size.num_edges, size.num_vertices) == (8, 7)
    assert {r.id: r.in_degree for r in g.in_degrees(e).collect()} == {11: 3, 12: 1, 13: 1, 14: 1, 16: 2}
    assert {r.id: r.out_degree for r in g.out_degrees(e).collect()} == {11: 1, 12: 2, 13: 1, 14: 2, 15: 2}
    assert {r.id: r.degree for r in g.degrees(e).collect()} == {11: 4, 12: 3, 13: 2, 14: 3, 15: 2, 16: 2}
    # Older callers: 12 of 13 (44), 15 of 11 twice (52), 14 and 12 of 16 (60 and 44).
    neighbours = {r.id: (r.callers, r.total_age) for r in g.aggregate_neighbours(v, e).collect()}
    assert neighbours == {11: (2, 104), 13: (1, 44), 16: (2, 104)}
    assert {r.id: r.avg_age for r in g.neighbour_average(g.aggregate_neighbours(v, e)).collect()} == {11: 52, 13: 44, 16: 52}
    assert sorted((r.src, r.dst) for r in g.subgraph_by_edge(e, "calls > 5").collect()) == [(11, 12), (12, 16), (13, 11), (15, 11)]
    kept, ke = g.subgraph_by_vertex_edge(v, e, "carrier = 'north'", "calls > 3")
    assert sorted(r.id for r in kept.collect()) == [11, 13, 15]
    assert sorted((r.src, r.dst) for r in ke.collect()) == [(13, 11), (15, 11)]
    assert g.triplets(v, e).count() == 8


def test_small_graph_pagerank(spark, small):
    subs, links = small
    v, e = g.resolve_vertices(subs, links), g.call_graph_edges(links)
    ranks = {r.id: r.rank for r in g.pagerank(spark, v.select("id"), e).collect()}
    expected = _brute_pagerank([i for i, _, _ in PEOPLE], [(a, b) for a, b, _ in CALLS])
    assert ranks == pytest.approx(expected)
    assert ranks[15] == ranks[17] == 0.15
    assert g.ranks_with_names(subs, g.pagerank(spark, v.select("id"), e)).count() == 7
    norm = g.normalize_ranks(g.pagerank(spark, v.select("id"), e)).collect()
    assert abs(sum(r.rank for r in norm) - 7) < 1e-9


def test_report_writes_both_subgraphs_with_vertices(spark, small, scratch):
    graph_jobs.call_graph_report(spark, *small, scratch)
    read = lambda name: spark.read.parquet(os.path.join(scratch, name))
    assert read("subgraph_edge/vertices").count() == 7 and read("subgraph_edge/edges").count() == 4
    assert read("subgraph_vertex_edge/vertices").count() == read("vertices").where(F.col("carrier") == graph_jobs.DEFAULT_CARRIER).count()
    assert read("size").first().num_vertices == 7


def test_chain_pagerank(spark):
    v = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    e = spark.createDataFrame([(1, 2), (2, 3)], "src long, dst long")
    ranks = {r.id: round(r.rank, 6) for r in g.pagerank(spark, v, e).collect()}
    assert ranks == {1: 0.15, 2: 0.2775, 3: 0.385875, 4: 0.15}
    chain = g.normalize_ranks(g.pagerank(spark, v.where("id < 4"), e))
    assert {r.id: round(r.rank, 6) for r in chain.collect()} == {1: 0.55325, 2: 1.023513, 3: 1.423237}


def test_messages_to_either_end(spark):
    vertices = spark.createDataFrame([(i, age) for i, _, age in PEOPLE], "id long, age int")
    edges = spark.createDataFrame(CALLS, "src long, dst long, calls int")
    merge = [F.max("message").alias("most"), F.count("message").alias("n")]
    # Each end of a call longer than two hears of the other one's age.
    long = F.col("calls") > 2
    got = g.aggregate_messages(vertices, edges, ["age"], merge, F.when(long, F.col("src_age")), F.when(long, F.col("dst_age")))
    ages, heard = {i: age for i, _, age in PEOPLE}, defaultdict(list)
    for src, dst, calls in CALLS:
        if calls > 2:
            heard[dst].append(ages[src])
            heard[src].append(ages[dst])
    assert {r.id: (r.most, r.n) for r in got.collect()} == {i: (max(x), len(x)) for i, x in heard.items()}


@pytest.mark.parametrize("slot_edges", [1000, 20])  # at 20, every source has several slots
def test_edges_stay_in_place(spark, slot_edges):
    edges = spark.range(5000).selectExpr("id % 40 AS src", "id % 900 AS dst")
    active = spark.range(40).selectExpr("id", "id + 1.0D AS delta")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send around
    try:
        laid_out, wide = g.lay_out_edges(edges, slot_edges)
        received = g.send_deltas(active, laid_out, wide)
        plan = received._jdf.queryExecution().executedPlan().toString()
        found = {r.id: r.delta for r in received.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert (wide is None) == (slot_edges == 1000)
    edge_side = plan.split("SortMergeJoin")[1].split("Scan ExistingRDD")[0]
    assert "Exchange" not in edge_side and "Sort " not in edge_side
    expected = defaultdict(float)
    for i in range(5000):
        expected[i % 900] += (i % 40 + 1) / 125
    assert found == pytest.approx(expected)


def test_pagerank_round_cap(spark):
    v = spark.createDataFrame([(1,), (2,)], "id long")
    e = spark.createDataFrame([(1, 2), (2, 1)], "src long, dst long")
    with pytest.raises(g.RoundLimitReached):
        g.pagerank(spark, v, e, max_rounds=3)


def test_edge_cases(spark):
    subs = spark.createDataFrame(
        [(1, "b", "x", None, 30), (1, "a", None, "M", 40), (2, "z", "y", "F", None), (9, "solo", "y", "F", 20)],
        "sub_id long, name string, carrier string, gender string, age int",
    )
    links = spark.createDataFrame([(1, 7, 1), (2, 2, 3), (1, 2, None)], "caller long, callee long, calls int")
    v = {r.id: tuple(r)[1:] for r in g.resolve_vertices(subs, links).collect()}
    assert v == {1: ("a", None, "M", 40), 2: ("z", "y", "F", None), 7: (None,) * 4, 9: ("solo", "y", "F", 20)}
    deg = {r.id: r.degree for r in g.degrees(g.call_graph_edges(links)).collect()}
    assert deg == {1: 2, 2: 3, 7: 1}
    assert g.subgraph_by_edge(g.call_graph_edges(links), "calls > 5").count() == 0


def _brute_pagerank(ids, edges, tol=1e-5, reset=0.15):
    out = defaultdict(list)
    for s, d in edges:
        out[s].append(d)
    delta = {i: reset for i in ids}
    rank = dict(delta)
    while True:
        nxt = defaultdict(float)
        sent = False
        for u, du in delta.items():
            if du > tol and out[u]:
                sent = True
                for d in out[u]:
                    nxt[d] += du / len(out[u])
        if not sent:
            return rank
        delta = {k: (1 - reset) * s for k, s in nxt.items()}
        for k, s in delta.items():
            rank[k] += s


def test_pagerank_matches_brute_force(spark):
    d = data_dir("sf0.01")
    links = spark.read.parquet(os.path.join(d, "call_links.parquet"))
    edges = [(r.caller, r.callee) for r in links.collect()]
    ids = [r.id for r in graph_jobs.graph_build(spark, d).select("id").collect()]
    expected = _brute_pagerank(ids, edges)
    got = {r.id: r.rank for r in graph_jobs.pagerank(spark, d).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9


def test_report_job_consistent(spark):
    d = data_dir("sf0.01")
    report = {r.id: r for r in graph_jobs.call_graph_report_job(spark, d).collect()}
    indeg = {r.id: r.in_degree for r in graph_jobs.in_degrees(spark, d).collect()}
    ranks = {r.id: r.rank for r in graph_jobs.pagerank(spark, d).collect()}
    assert set(report) == set(ranks)
    for k, r in report.items():
        assert r.in_degree == indeg.get(k, 0)
        assert r.degree == r.in_degree + r.out_degree
        assert abs(r.rank - ranks[k]) < 1e-9


def test_host_pagerank_matches_brute_force(spark):
    d = data_dir("sf0.001")
    flows = spark.read.parquet(os.path.join(d, "flow_records.parquet")).where("src_ip IS NOT NULL AND dst_ip IS NOT NULL")
    pairs = {(r.src_ip, r.dst_ip) for r in flows.select("src_ip", "dst_ip").collect()}
    ids = {a for p in pairs for a in p}
    expected = _brute_pagerank(ids, sorted(pairs))
    got = {r.ip: r.rank for r in graph_jobs.host_pagerank(spark, d).collect()}
    assert set(got) == ids
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-9
