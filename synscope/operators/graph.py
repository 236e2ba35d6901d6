"""Property-graph operators on two DataFrames.

A graph is ``vertices(id, ...attributes)`` and ``edges(src, dst, ...)``.
Edges keep parallel links and self-loops.  Every operator is a join or an
aggregation over those tables; aggregations combine partially before the
shuffle, which keeps a hub (a callee receiving a large share of all links)
from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from synscope.session import checkpoint_root

VERTEX_ATTRS = ["name", "carrier", "gender", "age"]


# ---------------------------------------------------------------- building

def call_graph_edges(links: DataFrame) -> DataFrame:
    """Edges of the call graph: one per link row, ``(src, dst, calls)``."""
    return links.select(F.col("caller").alias("src"), F.col("callee").alias("dst"), "calls")


def resolve_vertices(subscribers: DataFrame, links: DataFrame) -> DataFrame:
    """Vertex list: every subscriber id and every link endpoint, once.

    A repeated id takes its smallest (name, carrier, gender, age), compared
    field by field with null smallest and text by code point; endpoints
    missing from ``subscribers`` get null attributes.

    The id list is a hash ``distinct`` over both link ends (partial
    aggregation per task, so a hub costs one row per task).  The attribute
    choice, a ``min`` over a struct that Spark plans as a sort-based
    aggregate, runs over the subscriber table only, never over the links.
    """
    attrs = F.struct(*VERTEX_ATTRS)
    best = subscribers.groupBy(F.col("sub_id").alias("id")).agg(F.min(attrs).alias("a"))
    ids = (
        subscribers.select(F.col("sub_id").alias("id"))
        .unionByName(links.select(F.explode(F.array("caller", "callee")).alias("id")))
        .distinct()
    )
    joined = ids.join(best, "id", "left")
    return joined.select("id", *[F.col(f"a.{c}").alias(c) for c in VERTEX_ATTRS])


def graph_size(subscribers: DataFrame, links: DataFrame) -> DataFrame:
    """One row: ``num_edges`` (link rows) and ``num_vertices`` (distinct ids).

    Both counts come from one aggregation: per id, the number of links it
    calls out on; summing those gives the edge count.
    """
    subs = subscribers.select(F.col("sub_id").alias("id"), F.lit(0).alias("e"))
    callers = links.select(F.col("caller").alias("id"), F.lit(1).alias("e"))
    callees = links.select(F.col("callee").alias("id"), F.lit(0).alias("e"))
    per_id = subs.unionByName(callers).unionByName(callees).groupBy("id").agg(F.sum("e").alias("e"))
    return per_id.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("num_edges"),
        F.count(F.lit(1)).alias("num_vertices"),
    )


# ----------------------------------------------------------------- degrees

def in_degrees(edges: DataFrame) -> DataFrame:
    """Incoming edges per vertex; vertices without one have no row."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Outgoing edges per vertex; vertices without one have no row."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def degrees(edges: DataFrame) -> DataFrame:
    """Incoming plus outgoing edges per vertex; a self-loop adds 2."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


# --------------------------------------------------------------- subgraphs

def subgraph_by_edge(edges: DataFrame, predicate) -> DataFrame:
    """Edges satisfying ``predicate`` (a Column); the vertex set is unchanged."""
    return edges.where(predicate)


def subgraph_by_vertex_edge(vertices: DataFrame, edges: DataFrame, vertex_pred, edge_pred) -> tuple[DataFrame, DataFrame]:
    """Vertices satisfying ``vertex_pred`` and the ``edge_pred`` edges between them.

    Edges are kept by two semi-joins against the kept ids; a semi-join
    never multiplies rows, and the kept-id side is broadcast only when its
    size is proven small.
    """
    kept = vertices.where(vertex_pred)
    ids = kept.select("id")
    e = edges.where(edge_pred)
    e = e.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
    e = e.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return kept, e.select(*edges.columns)


def map_vertices(vertices: DataFrame, *cols: str) -> DataFrame:
    """Replace vertex attributes by ``cols``; ids (and edges) are unchanged."""
    return vertices.select("id", *cols)


# ---------------------------------------------------------------- triplets

def triplets(vertices: DataFrame, edges: DataFrame, attrs: list[str] | None = None) -> DataFrame:
    """Each edge with the attributes of both endpoints (``src_*`` and ``dst_*``)."""
    attrs = VERTEX_ATTRS if attrs is None else attrs
    src = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    out = edges.join(src, "src", "left").join(dst, "dst", "left")
    return out.select(*edges.columns, *src.columns[1:], *dst.columns[1:])


def aggregate_messages(
    vertices: DataFrame,
    edges: DataFrame,
    attrs: list[str],
    merge: list[Column],
    to_dst: Column | None = None,
    to_src: Column | None = None,
) -> DataFrame:
    """Let every edge send a message to either end, and merge what each vertex receives.

    The messages are expressions over the edge's columns and both ends'
    ``attrs`` (``src_*`` and ``dst_*``); a null message isn't sent. ``merge``
    are aggregates over the column ``message``. Parallel edges each send.
    Vertices that receive nothing have no row.
    """
    ends = [F.struct(F.col(end).alias("id"), message.alias("message")) for end, message in (("dst", to_dst), ("src", to_src)) if message is not None]
    sent = triplets(vertices, edges, attrs).select(F.inline(F.array(*ends))).where("message IS NOT NULL")
    return sent.groupBy("id").agg(*merge)


def aggregate_neighbours(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per callee: links from strictly older callers and the sum of their ages.

    Parallel edges each count and the call count is ignored; callees with
    no such link have no row.
    """
    merge = [F.count("message").alias("callers"), F.sum("message").cast("long").alias("total_age")]
    return aggregate_messages(vertices, edges, ["age"], merge, to_dst=F.when(F.col("src_age") > F.col("dst_age"), F.col("src_age")))


def neighbour_average(neighbours: DataFrame) -> DataFrame:
    """Mean age of the older callers by integer division (103 over 2 gives 51)."""
    return neighbours.select("id", F.expr("total_age div callers").cast("long").alias("avg_age"))


# ---------------------------------------------------------------- pagerank

class RoundLimitReached(RuntimeError):
    """PageRank did not settle within the allowed number of rounds."""


# A vertex with more out-edges than this has them in several places.
SLOT_EDGES = 100_000


def lay_out_edges(edges: DataFrame, slot_edges: int = SLOT_EDGES) -> tuple[DataFrame, DataFrame | None]:
    """Deal the edges out by source once, for joins that leave them where they are.

    Returns ``(src, slot, dst, share)``, where ``share`` is one over the source's
    out-degree, and ``(src, slots)`` of the sources whose edges take several
    slots, or None where there are none.
    """
    checkpoint_root(edges.sparkSession)
    slots = F.ceil(F.count(F.lit(1)) / slot_edges).alias("slots")
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"), slots)
    weighted = edges.select("src", "dst").join(degrees, "src").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("slots")).alias("slot"), "dst", (F.lit(1.0) / F.col("_deg")).alias("share")
    )
    wide = degrees.where("slots > 1").select("src", "slots").checkpoint(eager=True)
    wide = None if wide.isEmpty() else wide
    key = ["src", "slot"] if wide else ["src"]
    conf = edges.sparkSession.conf
    places, adaptive = int(conf.get("spark.sql.shuffle.partitions")), conf.get("spark.sql.adaptive.enabled")
    # A checkpoint keeps partitioning and order, so no later join moves or sorts the edges.
    # Only a plan that can't change while it runs tells them beforehand.
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return weighted.repartition(places, *key).sortWithinPartitions(*key).checkpoint(eager=True), wide
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def send_deltas(active: DataFrame, laid_out: DataFrame, wide: DataFrame | None) -> DataFrame:
    """``(id, delta)``: what each vertex receives when every ``active`` one shares its delta among its out-edges."""
    sent = active.select(F.col("id").alias("src"), "delta")
    if wide:
        slots = F.coalesce("slots", F.lit(1)).cast("long")
        sent = sent.join(wide, "src", "left").select("src", "delta", F.explode(F.sequence(F.lit(0).cast("long"), slots - 1)).alias("slot"))
    received = laid_out.join(sent, ["src", "slot"] if wide else "src")
    return received.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("delta") * F.col("share")).alias("delta"))


def pagerank(
    spark: SparkSession,
    vertex_ids: DataFrame,
    edges: DataFrame,
    tol: float = 1e-5,
    reset: float = 0.15,
    max_rounds: int = 500,
) -> DataFrame:
    """Unweighted, unnormalised PageRank by delta propagation.

    Every vertex starts with delta ``reset``.  In each round a vertex whose
    last delta exceeds ``tol`` sends ``delta / out_degree`` along each
    out-edge (parallel edges and self-loops each carry a share); a vertex's
    next delta is ``(1 - reset)`` times what it receives, and its rank is the
    sum of its deltas.  Rounds stop when no vertex sends; rank reaching a
    sink stays there.  Reaching ``max_rounds`` raises
    :class:`RoundLimitReached`.

    The edges are dealt out once; in each round only the deltas of vertices
    still changing move. The edges and each round's deltas are checkpointed
    to the shared checkpoint folder: the plan does not grow with the rounds
    and a lost executor costs one round, not the whole history.
    """
    laid_out, wide = lay_out_edges(edges)
    delta = vertex_ids.select("id", F.lit(reset).alias("delta")).checkpoint(eager=True)
    history = [delta]
    for _ in range(max_rounds):
        received = send_deltas(delta.where(F.col("delta") > tol), laid_out, wide)
        delta = received.withColumn("delta", F.col("delta") * (1.0 - reset)).checkpoint(eager=True)
        if delta.isEmpty():
            break
        history.append(delta)
    else:
        raise RoundLimitReached(f"PageRank still changing after {max_rounds} rounds")

    stacked = history[0]
    for h in history[1:]:
        stacked = stacked.unionByName(h)
    return stacked.groupBy("id").agg(F.sum("delta").alias("rank"))


def normalize_ranks(ranks: DataFrame) -> DataFrame:
    """Rescale ranks so they sum to the number of vertices.

    The two totals are one small aggregate fetched to the driver; the
    rescale itself is a projection, so no row moves.
    """
    row = ranks.agg(F.count(F.lit(1)).alias("v"), F.sum("rank").alias("s")).first()
    if not row["v"] or not row["s"]:
        return ranks
    factor = float(row["v"]) / float(row["s"])
    return ranks.select("id", (F.col("rank") * F.lit(factor)).alias("rank"))


def ranks_with_names(subscribers: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each subscriber row's own name with its id's rank; the id is dropped."""
    return subscribers.join(ranks, subscribers["sub_id"] == ranks["id"], "inner").select("name", "rank")
