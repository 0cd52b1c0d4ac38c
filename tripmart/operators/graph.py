"""Zone graph analytics: weighted PageRank and label-propagation communities.

The graph is built in Spark from trips: nodes are zone ids and edge weights
are trip counts, so its size is bounded by the zone-id domain however many
trips there are.  Iterations run as DataFrame joins and aggregations; a
block of iterations is planned at once and then written to a small scratch
table in the shared checkpoint folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.session import fresh_work_dir, remove_own_folder

DAMPING = 0.85


def trip_edges(fact: DataFrame) -> DataFrame:
    """(src, dst, w): trips from pickup to dropoff zone, self-loops included."""
    rows = fact.where(F.col("pickup_locationid").isNotNull() & F.col("dropoff_locationid").isNotNull())
    return rows.groupBy(F.col("pickup_locationid").alias("src"), F.col("dropoff_locationid").alias("dst")).agg(
        F.count(F.lit(1)).alias("w"))


def _materialise(spark: SparkSession, df: DataFrame, scratch: list[str]) -> DataFrame:
    path = fresh_work_dir(spark, "graph-iter")
    df.write.parquet(path)
    scratch.append(path)
    return spark.read.parquet(path)


def pagerank(edges: DataFrame, tol: float = 1e-10, block: int = 10, max_iter: int = 2000) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling mass spread over all nodes.

    r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/out(u) + D/N), D the rank of
    nodes without outgoing trips.  Since ranks always sum to 1, D equals
    1 - S where S is the total rank passed along edges, so each step needs
    only a sum over the (bounded) node table, not a driver round trip.
    Stops once the summed absolute change of one step is below ``tol``.
    """
    spark = edges.sparkSession
    scratch: list[str] = []
    try:
        edges = _materialise(spark, edges, scratch)
        nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
        n = nodes.count()
        out = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
        trans = _materialise(spark, edges.join(out, "src").select(
            "src", "dst", (F.col("w") / F.col("out_w")).alias("p")), scratch)
        nodes = _materialise(spark, nodes, scratch)
        all_rows = Window.partitionBy()

        def step(ranks: DataFrame) -> DataFrame:
            contrib = ranks.join(trans, ranks["id"] == trans["src"]).groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("p")).alias("c"))
            joined = nodes.join(contrib, nodes["id"] == contrib["dst"], "left").select(
                "id", F.coalesce("c", F.lit(0.0)).alias("c"))
            passed = F.sum("c").over(all_rows)
            return joined.select("id", ((1 - DAMPING) / n + DAMPING * (F.col("c") + (1 - passed) / n)).alias("rank"))

        ranks = _materialise(spark, nodes.select("id", F.lit(1.0 / n).alias("rank")), scratch)
        done = 0
        while done < max_iter:
            for _ in range(block - 1):
                ranks = step(ranks)
            prev = _materialise(spark, ranks, scratch)
            ranks = _materialise(spark, step(prev), scratch)
            done += block
            change = ranks.alias("a").join(prev.alias("b"), "id").agg(
                F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0]
            if change < tol:
                break
        else:
            raise RuntimeError(f"ranks still changed by {change} after {done} steps")
        trips_in = edges.groupBy(F.col("dst").alias("id")).agg(F.sum("w").alias("trips_in"))
        result = ranks.join(trips_in, "id", "left").select(
            F.col("id").alias("locationid"), "rank", F.coalesce("trips_in", F.lit(0)).cast("long").alias("trips_in"))
        return _materialise(spark, result, [])
    finally:
        for p in scratch:
            remove_own_folder(spark, p)


def label_propagation(edges: DataFrame) -> DataFrame:
    """Communities by modularity-adjusted label propagation on the undirected trip graph.

    Every zone starts with its own id as label.  In each step a zone takes the
    label l maximising W(u,l) - k_u K_l / 2m: its trip weight to neighbours
    labelled l, less what a random graph with the same degrees would give
    (k_u its weighted degree, K_l the total degree of the other zones labelled
    l, m the total weight).  The penalty keeps hub zones from absorbing everything.  Ties go
    to the smallest label; self-loops are ignored.  Zones with even and odd ids
    update in alternate steps.  A pair of steps counts only if it raises the
    modularity of the whole division; the first that doesn't ends the search,
    so it always ends, with the best labels seen.
    """
    spark = edges.sparkSession
    scratch: list[str] = []
    try:
        edges = _materialise(spark, edges, scratch)
        und = edges.where(F.col("src") != F.col("dst"))
        und = und.select("src", "dst", "w").union(und.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w"))
        und = _materialise(spark, und.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w")), scratch)
        nodes = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
        deg = und.groupBy(F.col("src").alias("id")).agg(F.sum("w").alias("k"))
        deg = _materialise(spark, nodes.join(deg, "id", "left").select("id", F.coalesce("k", F.lit(0.0)).alias("k")),
                           scratch)
        two_m = deg.agg(F.sum("k")).first()[0] or 1.0
        labels = _materialise(spark, nodes.select("id", F.col("id").alias("label")), scratch)

        def step(lab: DataFrame, parity: int) -> DataFrame:
            vol = lab.join(deg, "id").groupBy("label").agg(F.sum("k").alias("label_vol"))
            towards = und.join(lab, und["dst"] == lab["id"]).select("src", "label", "w")
            own = lab.select(F.col("id").alias("src"), "label", F.lit(0.0).alias("w"))
            weight = towards.unionByName(own).groupBy("src", "label").agg(F.sum("w").alias("W"))
            current = lab.select(F.col("id").alias("src"), F.col("label").alias("current"))
            others = F.col("label_vol") - F.when(F.col("label") == F.col("current"), F.col("k")).otherwise(F.lit(0.0))
            scored = (weight.join(vol, "label").join(deg.withColumnRenamed("id", "src"), "src").join(current, "src")
                            .select("src", "label", (F.col("W") - F.col("k") * others / two_m).alias("score")))
            best = scored.groupBy("src").agg(F.max(F.struct("score", (-F.col("label")).alias("neg"))).alias("b"))
            chosen = best.select(F.col("src").alias("cid"), (-F.col("b.neg")).alias("new_label"))
            movable = F.pmod(F.col("id"), F.lit(2)) == parity
            return lab.join(chosen, lab["id"] == chosen["cid"], "left").select(
                "id", F.when(movable, F.coalesce("new_label", "label")).otherwise(F.col("label")).alias("label"))

        def modularity(lab: DataFrame) -> float:
            ends = und.join(lab.withColumnsRenamed({"id": "src", "label": "a"}), "src").join(
                lab.withColumnsRenamed({"id": "dst", "label": "b"}), "dst")
            inside = ends.where("a = b").agg(F.sum("w")).first()[0] or 0.0
            volumes = lab.join(deg, "id").groupBy("label").agg((F.sum("k") / two_m).alias("v"))
            return inside / two_m - (volumes.agg(F.sum(F.col("v") * F.col("v"))).first()[0] or 0.0)

        reached = modularity(labels)
        while True:
            after = _materialise(spark, step(step(labels, 0), 1), scratch)
            now = modularity(after)
            if now <= reached + 1e-9:
                break
            labels, reached = after, now
        return _materialise(spark, labels, [])
    finally:
        for p in scratch:
            remove_own_folder(spark, p)
