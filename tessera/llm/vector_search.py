"""Approximate nearest neighbours on a graph built by NN-descent.

A neighbour of a neighbour is likely a neighbour. From first neighbours, found
among vectors on the same side of random planes, each round brings together
all neighbours of every node, compares them with each other, and keeps the
nearest ones of each. A query then walks the graph greedily: it always looks at
the neighbours of the nearest nodes it knows, until these bring nothing nearer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import join_path, new_work_dir

NEIGHBOURS = 24  # of each node in the graph
REVERSE = 16  # nodes that a node takes in, a round, of those that have it as neighbour
ROUNDS = 4
PLANES_SETS, CELL = 3, 200  # groupings for the first neighbours, and the size they aim at
OFFERS = 10  # nearest nodes that a comparison reports for each node
BEAM, EXPANDED = 512, 64  # nodes a query holds, and of them those it looks beyond in a step
SLICE_QUERIES = 50  # queries whose next nodes are unpacked at a time
ENTRIES = 500  # nodes at which queries can start

EDGES = "node long, ids array<long>, distances array<double>"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (float64 bytes) of vectors that are finite, not zero and of the commonest length."""
    whole = vectors.filter("vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("e"))
    whole = whole.filter(F.forall("e", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                         & F.exists("e", lambda x: x != 0))
    length = whole.groupBy(F.size("e").alias("n")).count().orderBy(F.desc("count"), "n").first()

    def run(batches):
        for batch in batches:
            rows = batch.column(1)
            values = rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1) + 0.0  # -0.0 is 0.0
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in values], pa.binary())],
                                             names=["vec_id", "vector"])

    whole = whole.filter(F.size("e") == (length[0] if length else 0))
    return whole.mapInArrow(run, "vec_id long, vector binary")


def matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def compare_all(ids: np.ndarray, vectors: np.ndarray, count: int) -> list[tuple[int, list, list]]:
    """For each of the nodes the ``count`` nearest others."""
    apart = squared(vectors, vectors)
    np.fill_diagonal(apart, np.inf)
    count = min(count, len(ids) - 1)
    if count < 1:
        return []
    nearest = np.argpartition(apart, count - 1, 1)[:, :count]
    return list(zip(ids.tolist(), ids[nearest].tolist(), np.take_along_axis(apart, nearest, 1).tolist()))


def edge_batch(rows: list[tuple[int, list, list]]) -> pa.RecordBatch:
    nodes, ids, distances = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(ids, pa.list_(pa.int64())),
                                       pa.array(distances, pa.list_(pa.float64()))], names=["node", "ids", "distances"])


def keep_nearest(edges: DataFrame) -> DataFrame:
    """One row per node with its NEIGHBOURS nearest among all offered."""

    def run(batches):
        for batch in batches:
            rows = []
            for node, ids, distances in zip(*[batch.column(k).to_pylist() for k in range(3)]):
                found = {i: d for some, far in zip(ids, distances) for i, d in zip(some, far)}
                best = sorted(found.items(), key=lambda x: (x[1], x[0]))[:NEIGHBOURS]
                rows.append((node, [i for i, _ in best], [d for _, d in best]))
            yield edge_batch(rows)

    return edges.groupBy("node").agg(F.collect_list("ids"), F.collect_list("distances")).mapInArrow(run, EDGES)


def first_neighbours(nodes: DataFrame, count: int) -> DataFrame:
    """Neighbours among nodes on the same side of random planes; full cells are dealt into parts."""
    planes = max(0, math.ceil(math.log2(max(count, 1) / CELL)))

    def cells(batches):
        for batch in batches:
            vectors = matrix(batch.column(1).to_pylist())
            for k in range(PLANES_SETS):
                normal = np.random.default_rng(k).normal(size=(vectors.shape[1], planes))
                cell = ((vectors @ normal > 0) @ (1 << np.arange(planes, dtype=np.int64))) * PLANES_SETS + k
                yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), *batch.columns], names=["cell", "node", "vector"])

    dealt = nodes.select("node", "vector").mapInArrow(cells, "cell long, node long, vector binary")
    sizes = dealt.groupBy(F.col("cell").alias("_cell")).agg(F.ceil(F.count("*") / (2 * CELL)).alias("parts"))
    dealt = dealt.join(sizes, F.col("cell") == F.col("_cell")).withColumn("part", F.pmod(F.xxhash64("node"), "parts"))

    def compare(table: pa.Table) -> pa.Table:
        rows = compare_all(table.column("node").to_numpy(), matrix(table.column("vector").to_pylist()), NEIGHBOURS)
        return pa.Table.from_batches([edge_batch(rows)])

    return dealt.select("cell", "part", "node", "vector").groupBy("cell", "part").applyInArrow(compare, EDGES)


def meet_neighbours(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every node's neighbours compared with each other: the edges that this offers."""
    ahead = graph.select("node", F.explode("ids").alias("other"))
    turn = Window.partitionBy("node").orderBy(F.xxhash64("node", "other"))
    back = ahead.select(F.col("other").alias("node"), F.col("node").alias("other")).withColumn("k", F.row_number().over(turn))
    around = ahead.union(back.filter(F.col("k") <= REVERSE).drop("k")).union(nodes.select("node", F.col("node").alias("other"))).distinct()
    vectors = nodes.select(F.col("node").alias("_other"), "vector")
    met = around.join(vectors, F.col("other") == F.col("_other")).groupBy("node").agg(
        F.collect_list(F.struct("other", "vector")).alias("met"))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for met in batch.column(0).slice(at, 500):
                    inner = met.values
                    rows += compare_all(inner.field(0).to_numpy(), matrix(inner.field(1).to_pylist()), OFFERS)
                yield edge_batch(rows)

    return met.select("met").mapInArrow(run, EDGES)


class NeighbourGraph:
    """An index of vectors: distinct ones as nodes, their copies, and each node's neighbours."""

    def __init__(self, vectors: DataFrame, copies: int = 11):
        """``copies``: how many vector ids a node can answer with, smallest first."""
        self.spark = vectors.sparkSession
        self.work = new_work_dir(self.spark, "vector_search")
        usable = self.written(usable_vectors(vectors), "vectors")
        self.nodes = self.written(usable.groupBy("vector").agg(F.min("vec_id").alias("node")), "nodes")
        rank = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
        ranked = usable.distinct().withColumn("k", rank).filter(F.col("k") <= copies).drop("k")
        self.members = self.written(ranked.join(self.nodes, "vector").select("node", "vec_id"), "members")
        self.usable = usable
        graph = self.written(keep_nearest(first_neighbours(self.nodes, self.nodes.count())), "graph0")
        for k in range(ROUNDS):
            graph = self.written(keep_nearest(graph.union(meet_neighbours(graph, self.nodes))), f"graph{k + 1}")
        self.graph = graph

    def written(self, frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(join_path(self.work, name))
        return self.spark.read.parquet(join_path(self.work, name))

    def search(self, queries: DataFrame, count: int) -> DataFrame:
        """``query_id``, ``rank``, ``vec_id`` and ``score`` (distance) of each query's nearest vectors.

        ``queries`` has ``query_id`` and ``vector`` as :func:`usable_vectors`
        gives it. A query never finds the vector whose ``vec_id`` is its own
        ``query_id``; of equally near vectors the smaller ``vec_id`` comes first.
        """
        entries = self.nodes.orderBy(F.xxhash64("node")).limit(ENTRIES).toArrow()  # ENTRIES at most
        starts = (entries.column("node").to_numpy(), entries.column("vector").to_pylist())

        def enter(batches):
            for batch in batches:
                rows = []
                for vector in matrix(batch.column(1).to_pylist()) if batch.num_rows and len(starts[0]) else ():
                    far = squared(vector[None], matrix(starts[1]))[0]
                    near = np.argsort(far, kind="stable")[:EXPANDED]
                    rows.append((starts[0][near].tolist(), far[near].tolist()))
                found = pa.array([r[0] for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, *found, pa.array([[]] * len(rows), pa.list_(pa.int64()))], names=names)

        names = ["query_id", "vector", "ids", "distances", "seen"]
        schema = "query_id long, vector binary, ids array<long>, distances array<double>, seen array<long>"
        own = self.nodes.select(F.col("vector").alias("_vector"), "node")
        beams = queries.select("query_id", "vector").mapInArrow(enter, schema).join(own, F.col("vector") == F.col("_vector"), "left")
        known = F.col("node").isNotNull() & ~F.coalesce(F.array_contains("ids", F.col("node")), F.lit(False))
        beams = beams.select("query_id", "vector", F.when(known, F.concat(F.array("node"), "ids")).otherwise(F.col("ids")).alias("ids"),
                             F.when(known, F.concat(F.array(F.lit(0.0)), "distances")).otherwise(F.col("distances")).alias("distances"), "seen")
        step, beams = 0, self.written(beams, "beams0")
        while True:
            ahead = F.slice(F.filter("ids", lambda i: ~F.array_contains("seen", i)), 1, EXPANDED)
            front = beams.select("query_id", F.explode(ahead).alias("at"))
            if front.isEmpty():
                break
            step += 1
            beams = self.written(self.advance(beams, front, ahead, schema), f"beams{step}")
        members = self.members.withColumnRenamed("node", "_node")
        found = beams.select("query_id", F.explode(F.arrays_zip("ids", "distances")).alias("hit")).join(
            members, F.col("hit.ids") == F.col("_node")).filter("vec_id != query_id")
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.select("query_id", "vec_id", F.sqrt("hit.distances").alias("score")).withColumn(
            "rank", F.row_number().over(order)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")

    def advance(self, beams: DataFrame, front: DataFrame, ahead, schema: str) -> DataFrame:
        """The beams after a look at the neighbours of the nodes in ``front``."""
        graph = self.graph.select(F.col("node").alias("_at"), "ids")
        beyond = front.join(graph, F.col("at") == F.col("_at")).select("query_id", F.explode("ids").alias("other")).distinct()
        vectors = self.nodes.select("node", F.col("vector").alias("there"))
        offered = beyond.join(vectors, F.col("other") == F.col("node")).groupBy(F.col("query_id").alias("_query")).agg(
            F.collect_list("other").alias("others"), F.collect_list("there").alias("theirs"))
        joined = beams.join(offered, F.col("query_id") == F.col("_query"), "left").select(
            "query_id", "vector", "ids", "distances", F.concat("seen", ahead).alias("seen"), "others", "theirs")

        def run(batches):
            for batch in batches:
                for at in range(0, batch.num_rows, SLICE_QUERIES):
                    rows = []
                    for row in batch.slice(at, SLICE_QUERIES).to_pylist():
                        near = dict(zip(row["ids"], row["distances"]))
                        if row["others"]:
                            apart = matrix(row["theirs"]) - np.frombuffer(row["vector"], np.float64)
                            near.update(zip(row["others"], (apart * apart).sum(1).tolist()))
                        best = sorted(near.items(), key=lambda x: (x[1], x[0]))[:BEAM]
                        rows.append({"query_id": row["query_id"], "vector": row["vector"], "ids": [i for i, _ in best],
                                     "distances": [d for _, d in best], "seen": row["seen"]})
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([
                        ("query_id", pa.int64()), ("vector", pa.binary()), ("ids", pa.list_(pa.int64())),
                        ("distances", pa.list_(pa.float64())), ("seen", pa.list_(pa.int64()))]))

        return joined.mapInArrow(run, schema)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, against all vectors."""
    index = NeighbourGraph(spark.read.parquet(f"{tables}/embeddings.parquet"))
    queries = index.usable.filter("vec_id % 100 = 0").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    return index.search(queries, 10)
