"""Approximate nearest neighbours by cosine: probed lists scanned with adaptive dimensions.

Vectors are scaled to unit length and dealt to lists by their nearest centroid; a query scans
the ``probes`` lists nearest to it.  Within a list, vectors are rotated at random and read in
blocks of columns.  After each block a hypothesis test compares the distance so far, scaled up
to all columns, with the query's current k-th best: a vector that is too far with high
confidence is abandoned.  Survivors are scored in double precision on the original values.

Centroids are fitted on at most ``SAMPLE`` vectors; every vector is indexed.  Large lists are
split by hash on both sides, so no task holds a whole list.  Of equal vectors only the ``k + 1``
with the smallest ids can be among the k nearest, and only they are searched.  Vectors that are
null, zero, of another length than most, or hold null or non-finite components take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SAMPLE = 20_000
LIST_ROWS = 4096
COLUMNS = 16
CONFIDENCE = 2.1


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def fit_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centroids of unit vectors by a few rounds of k-means."""
    centroids = sample[np.random.default_rng(1).choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(8):
        nearest = (sample @ centroids.T).argmax(axis=1)
        held = np.bincount(nearest, minlength=len(centroids)) > 0
        sums = np.stack([np.bincount(nearest, weights=sample[:, d], minlength=len(centroids)) for d in range(sample.shape[1])], axis=1)
        sums[~held] = centroids[~held]
        centroids = sums / np.maximum(np.sqrt((sums * sums).sum(axis=1, keepdims=True)), 1e-300)
    return centroids


def _assign(centroids, probes: int):
    """The ``probes`` nearest lists of each vector."""

    def run(batches):
        for batch in batches:
            near = np.argsort(-(_unit(_matrix(batch.column("embedding"))) @ centroids.value.T), axis=1, kind="stable")[:, :probes]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(near) + 1, dtype=np.int32) * near.shape[1]), pa.array(near.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("embedding"), lists], ["vec_id", "embedding", "lists"])

    return run, "vec_id long, embedding array<double>, lists array<int>"


def _scan(k: int):
    def run(key, queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(queries) and len(rows):
            vectors, ids = _matrix(rows["embedding"]), rows["vec_id"].to_numpy()
            size = vectors.shape[1]
            turn = np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))[0]
            turned = _unit(vectors) @ turn
            asked = _matrix(queries["embedding"])
            for query_id, original, query in zip(queries["vec_id"].to_pylist(), asked, _unit(asked) @ turn, strict=True):
                first = ((turned[: 8 * k] - query) ** 2).sum(axis=1)[ids[: 8 * k] != query_id]
                limit = np.partition(first, k - 1)[k - 1] if len(first) >= k else np.inf
                alive, so_far = np.flatnonzero(ids != query_id), 0.0
                for start in range(0, size, COLUMNS):
                    stop = min(start + COLUMNS, size)
                    so_far = so_far + ((turned[alive, start:stop] - query[start:stop]) ** 2).sum(axis=1)
                    slack = (1 + CONFIDENCE / np.sqrt(stop)) ** 2 if stop < size else 1 + 1e-9
                    near = so_far * (size / stop) <= limit * slack + 1e-12
                    alive, so_far = alive[near], so_far[near]
                exact = vectors[alive]
                score = (exact * original).sum(axis=1) / (np.sqrt((exact * exact).sum(axis=1)) * np.sqrt((original * original).sum()))
                for i in np.lexsort((ids[alive], -score))[:k].tolist():
                    found.append((query_id, int(ids[alive[i]]), float(score[i])))
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()), "score": pa.array(columns[2], pa.float64())})

    return run, "query_id long, vec_id long, score double"


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, probed_share: float = 0.6) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both ``vec_id``, ``embedding``), never the query's own row."""
    spark = vectors.sparkSession
    whole = F.expr("embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")

    def usable(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & whole).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))

    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    vectors = vectors.where(F.size("embedding") == sizes["size"]).withColumn("_n", F.row_number().over(alike)).where(f"_n <= {k + 1}").drop("_n")
    queries = queries.where(F.size("embedding") == sizes["size"])
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    lists = max(1, int(min(sizes["count"] ** 0.5, 4096)))
    fitted = fit_centroids(_unit(_matrix(sample["embedding"])), lists)
    centroids = spark.sparkContext.broadcast(fitted)
    probes = max(1, -(-int(len(fitted) * probed_share * 100) // 100), min(8, len(fitted)))

    held = vectors.mapInArrow(*_assign(centroids, 1)).withColumn("list", F.col("lists")[0]).drop("lists")
    asked = queries.mapInArrow(*_assign(centroids, probes)).withColumn("list", F.explode("lists")).drop("lists")
    parts = held.groupBy("list").agg(F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("parts"))
    shares = asked.groupBy("list").agg(F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("shares"))
    split = parts.join(shares, "list").select("list", "parts", "shares")
    slot = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    held = held.join(F.broadcast(split), "list").withColumn("part", (slot % F.col("parts")).cast("int")).withColumn("share", F.explode(F.expr("sequence(0, shares - 1)")))
    asked = asked.join(F.broadcast(split.toDF("list", "cuts", "turns")), "list")
    asked = asked.select("vec_id", "embedding", "list", F.explode(F.expr("sequence(0, cuts - 1)")).alias("part"), (slot % F.col("turns")).cast("int").alias("share"))
    keys = ["list", "part", "share"]

    scanned = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(*_scan(k))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scanned.withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}").select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, searched among all."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
