"""Call-graph jobs over ``subscribers`` (vertices) and ``call_links`` (edges)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.operators import flows as flow_ops
from synscope.operators import graph as g
from synscope.session import new_run_dir
from synscope.sources.sinks import write_and_reload
from synscope.sources.tables import read_table

DEFAULT_CARRIER = "Aurora Mobile"


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "subscribers"), read_table(spark, data_dir, "call_links")


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    subs, links = _inputs(spark, data_dir)
    return g.resolve_vertices(subs, links), g.call_graph_edges(links)


# Reference SQL for the vertex list: smallest attributes per id, null first.
GRAPH_BUILD_SQL = """
WITH attrs AS (
  SELECT sub_id AS id, name, carrier, gender, age,
         row_number() OVER (PARTITION BY sub_id ORDER BY name ASC NULLS FIRST, carrier ASC NULLS FIRST,
                            gender ASC NULLS FIRST, age ASC NULLS FIRST) AS rn
  FROM subscribers
), ids AS (
  SELECT sub_id AS id FROM subscribers UNION SELECT caller FROM call_links UNION SELECT callee FROM call_links
)
SELECT ids.id, name, carrier, gender, age FROM ids LEFT JOIN attrs ON ids.id = attrs.id AND rn = 1
"""


def graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the vertex list; vertex and edge tables are written to a run folder."""
    vertices, edges = _graph(spark, data_dir)
    run = new_run_dir(spark, "graph_build")
    edges.write.mode("overwrite").parquet(f"{run}/edges")
    return write_and_reload(spark, vertices, f"{run}/vertices")


GRAPH_SIZE_SQL = """
SELECT (SELECT count(*) FROM call_links) AS num_edges,
       (SELECT count(*) FROM (SELECT sub_id FROM subscribers UNION SELECT caller FROM call_links
                              UNION SELECT callee FROM call_links)) AS num_vertices
"""


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    subs, links = _inputs(spark, data_dir)
    return g.graph_size(subs, links)


IN_DEGREES_SQL = "SELECT callee AS id, count(*) AS in_degree FROM call_links GROUP BY callee"
OUT_DEGREES_SQL = "SELECT caller AS id, count(*) AS out_degree FROM call_links GROUP BY caller"
DEGREES_SQL = """
SELECT id, count(*) AS degree
FROM (SELECT caller AS id FROM call_links UNION ALL SELECT callee FROM call_links)
GROUP BY id
"""


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.in_degrees(g.call_graph_edges(read_table(spark, data_dir, "call_links")))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.out_degrees(g.call_graph_edges(read_table(spark, data_dir, "call_links")))


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return g.degrees(g.call_graph_edges(read_table(spark, data_dir, "call_links")))


SUBGRAPH_BY_EDGE_SQL = "SELECT caller AS src, callee AS dst, calls FROM call_links WHERE calls > 5"


def subgraph_by_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with more than five calls; all vertices are kept in the written subgraph."""
    vertices, edges = _graph(spark, data_dir)
    run = new_run_dir(spark, "subgraph_by_edge")
    vertices.write.mode("overwrite").parquet(f"{run}/vertices")
    return write_and_reload(spark, g.subgraph_by_edge(edges, F.col("calls") > 5), f"{run}/edges")


SUBGRAPH_BY_VERTEX_EDGE_SQL = f"""
WITH v AS ({GRAPH_BUILD_SQL})
SELECT caller AS src, callee AS dst, calls FROM call_links
WHERE calls > 1
  AND caller IN (SELECT id FROM v WHERE carrier = '{DEFAULT_CARRIER}')
  AND callee IN (SELECT id FROM v WHERE carrier = '{DEFAULT_CARRIER}')
"""


def subgraph_by_vertex_edge(spark: SparkSession, data_dir: str, carrier: str = DEFAULT_CARRIER) -> DataFrame:
    """One carrier's subscribers and the links between them with more than one call."""
    vertices, edges = _graph(spark, data_dir)
    kept, kept_edges = g.subgraph_by_vertex_edge(vertices, edges, F.col("carrier") == carrier, F.col("calls") > 1)
    run = new_run_dir(spark, "subgraph_by_vertex_edge")
    kept.write.mode("overwrite").parquet(f"{run}/vertices")
    return write_and_reload(spark, kept_edges, f"{run}/edges")


MAP_VERTICES_SQL = f"SELECT id, age FROM ({GRAPH_BUILD_SQL})"


def map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, _ = _graph(spark, data_dir)
    return g.map_vertices(vertices, "age")


GRAPH_TRIPLETS_SQL = f"""
WITH v AS ({GRAPH_BUILD_SQL})
SELECT l.caller AS src, l.callee AS dst, l.calls,
       s.name AS src_name, s.carrier AS src_carrier, s.gender AS src_gender, s.age AS src_age,
       d.name AS dst_name, d.carrier AS dst_carrier, d.gender AS dst_gender, d.age AS dst_age
FROM call_links l LEFT JOIN v s ON l.caller = s.id LEFT JOIN v d ON l.callee = d.id
"""


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, data_dir)
    return g.triplets(vertices, edges)


AGGREGATE_NEIGHBOURS_SQL = f"""
WITH v AS ({GRAPH_BUILD_SQL})
SELECT l.callee AS id, count(*) AS callers, CAST(sum(s.age) AS BIGINT) AS total_age
FROM call_links l JOIN v s ON l.caller = s.id JOIN v d ON l.callee = d.id
WHERE s.age IS NOT NULL AND d.age IS NOT NULL AND s.age > d.age
GROUP BY l.callee
"""


def aggregate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, data_dir)
    return g.aggregate_neighbours(vertices, edges)


NEIGHBOUR_AVERAGE_SQL = f"SELECT id, CAST(total_age // callers AS BIGINT) AS avg_age FROM ({AGGREGATE_NEIGHBOURS_SQL})"


def neighbour_average(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, data_dir)
    return g.neighbour_average(g.aggregate_neighbours(vertices, edges))


# --------------------------------------------------------------- pagerank

def _pagerank_sql(ids_sql: str, edges_sql: str) -> str:
    """Delta-propagation PageRank as a recursive query: one step per round."""
    return f"""
WITH RECURSIVE v AS ({ids_sql}), e AS ({edges_sql}),
deg AS (SELECT src, count(*) AS d FROM e GROUP BY src),
w AS (SELECT e.src, e.dst, 1.0 / deg.d AS share FROM e JOIN deg USING (src)),
pr(step, id, delta) AS (
  SELECT 0, id, CAST(0.15 AS DOUBLE) FROM v
  UNION ALL
  SELECT pr.step + 1, w.dst, 0.85 * sum(pr.delta * w.share)
  FROM pr JOIN w ON pr.id = w.src
  WHERE pr.delta > 1e-5
  GROUP BY pr.step, w.dst
)
SELECT id, sum(delta) AS rank FROM pr GROUP BY id
"""


_CALL_IDS_SQL = "SELECT sub_id AS id FROM subscribers UNION SELECT caller FROM call_links UNION SELECT callee FROM call_links"

PAGERANK_SQL = _pagerank_sql(_CALL_IDS_SQL, "SELECT caller AS src, callee AS dst FROM call_links")

PAGERANK_NORMALIZED_SQL = f"""
SELECT id, rank * count(*) OVER () / sum(rank) OVER () AS rank FROM ({PAGERANK_SQL})
"""

RANKS_WITH_NAMES_SQL = f"SELECT s.name, r.rank FROM subscribers s JOIN ({PAGERANK_SQL}) r ON s.sub_id = r.id"

HOST_PAGERANK_SQL = _pagerank_sql(
    "SELECT src_ip AS id FROM flow_records WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL "
    "UNION SELECT dst_ip FROM flow_records WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL",
    "SELECT DISTINCT src_ip AS src, dst_ip AS dst FROM flow_records WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL",
).replace("SELECT id, sum(delta) AS rank", "SELECT id AS ip, sum(delta) AS rank")


def _call_graph_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    vertices, edges = _graph(spark, data_dir)
    return g.pagerank(spark, vertices.select("id"), edges)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised PageRank of the call graph (tolerance 1e-5)."""
    return _call_graph_ranks(spark, data_dir)


def pagerank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call-graph PageRank rescaled to sum to the number of vertices."""
    return g.normalize_ranks(_call_graph_ranks(spark, data_dir))


def ranks_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber row's name with its rank."""
    subs = read_table(spark, data_dir, "subscribers")
    return g.ranks_with_names(subs, _call_graph_ranks(spark, data_dir))


def host_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank over the host graph of distinct (src_ip, dst_ip) pairs from flows."""
    flows = read_table(spark, data_dir, "flow_records")
    pairs = flow_ops.host_graph_edges(flows).select(F.col("src_ip").alias("src"), F.col("dst_ip").alias("dst"))
    run = new_run_dir(spark, "host_pagerank")
    pairs = write_and_reload(spark, pairs, f"{run}/edges")
    ids = pairs.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    ranks = g.pagerank(spark, ids, pairs)
    return ranks.select(F.col("id").alias("ip"), "rank")


# ------------------------------------------------------------- whole job

def call_graph_report(spark: SparkSession, subscribers: DataFrame, links: DataFrame, run: str) -> DataFrame:
    """Per vertex: degrees (0 when absent), older-caller aggregates and PageRank.

    Also writes ``size/`` (edge and vertex counts), ``subgraph_edge/`` and
    ``subgraph_vertex_edge/`` (both subgraphs with their vertices) and
    ``ranks_with_names/`` under ``run``.  The vertex and edge tables are
    written first and every step reads them back, so the inputs are resolved
    once.
    """
    vertices = write_and_reload(spark, g.resolve_vertices(subscribers, links), f"{run}/vertices")
    edges = write_and_reload(spark, g.call_graph_edges(links), f"{run}/edges")
    g.graph_size(subscribers, links).write.mode("overwrite").parquet(f"{run}/size")
    g.subgraph_by_edge(edges, F.col("calls") > 5).write.mode("overwrite").parquet(f"{run}/subgraph_edge/edges")
    vertices.write.mode("overwrite").parquet(f"{run}/subgraph_edge/vertices")
    kept, kept_edges = g.subgraph_by_vertex_edge(
        vertices, edges, F.col("carrier") == DEFAULT_CARRIER, F.col("calls") > 1
    )
    kept.write.mode("overwrite").parquet(f"{run}/subgraph_vertex_edge/vertices")
    kept_edges.write.mode("overwrite").parquet(f"{run}/subgraph_vertex_edge/edges")
    ranks = write_and_reload(spark, g.pagerank(spark, vertices.select("id"), edges), f"{run}/ranks")
    g.ranks_with_names(subscribers, ranks).write.mode("overwrite").parquet(f"{run}/ranks_with_names")

    neighbours = g.aggregate_neighbours(vertices, edges)
    report = (
        vertices.select("id")
        .join(g.in_degrees(edges), "id", "left")
        .join(g.out_degrees(edges), "id", "left")
        .join(neighbours, "id", "left")
        .join(ranks, "id", "left")
        .select(
            "id",
            F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
            (F.coalesce("in_degree", F.lit(0)) + F.coalesce("out_degree", F.lit(0))).alias("degree"),
            "callers",
            "total_age",
            F.expr("total_age div callers").alias("avg_age"),
            "rank",
        )
    )
    return write_and_reload(spark, report, f"{run}/report")


CALL_GRAPH_REPORT_SQL = f"""
SELECT v.id,
       coalesce(i.in_degree, 0) AS in_degree,
       coalesce(o.out_degree, 0) AS out_degree,
       coalesce(i.in_degree, 0) + coalesce(o.out_degree, 0) AS degree,
       n.callers, n.total_age, CAST(n.total_age // n.callers AS BIGINT) AS avg_age, r.rank
FROM ({GRAPH_BUILD_SQL}) v
LEFT JOIN ({IN_DEGREES_SQL}) i USING (id)
LEFT JOIN ({OUT_DEGREES_SQL}) o USING (id)
LEFT JOIN ({AGGREGATE_NEIGHBOURS_SQL}) n USING (id)
LEFT JOIN ({PAGERANK_SQL}) r USING (id)
"""


def call_graph_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    subs, links = _inputs(spark, data_dir)
    return call_graph_report(spark, subs, links, new_run_dir(spark, "call_graph_report_job"))
