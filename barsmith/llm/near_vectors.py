"""Near-duplicate embeddings by cross-polytope hashing.

Vectors are rotated by fast Hadamard transforms with random signs; the axis
nearest to the result is the hash. Each table joins several such hashes into a
bucket, and a vector also enters the buckets it nearly fell into. Candidates
of a bucket are verified by their exact cosine. Equal vectors are folded into
one first, which stands for all of them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.buckets import deal_buckets, each_bucket
from barsmith.llm.components import connected_components
from barsmith.llm.vectors import usable_vectors
from barsmith.sources.tables import shared_folder


def _rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Pseudo-random rotation: a sign flip and a Hadamard transform for each
    row of ``signs``."""
    for flip in signs:
        x, step = x * flip, 1
        while step < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, step)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(x.shape)
            step *= 2
    return x


def bucket_codes(vectors: np.ndarray, tables: int, rotations: int, seed: int = 7) -> np.ndarray:
    """Bucket codes of unit vectors, shape (vectors, tables, rotations + 1):
    the vector's own bucket first, then for each rotation the bucket with its
    second-nearest axis in place of the nearest."""
    n, dim = vectors.shape
    width = 1 << max(1, (dim - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :dim] = vectors
    draw = np.random.default_rng([seed, dim])
    codes = np.zeros((n, tables, rotations + 1), np.int64)
    row = np.arange(n)
    for table in range(tables):
        for turn in range(rotations):
            turned = _rotate(padded, draw.choice([-1.0, 1.0], (3, width)))
            size = np.abs(turned)
            best = size.argmax(1)
            size[row, best] = -1
            second = size.argmax(1)
            axes = [2 * a + (turned[row, a] < 0) for a in (best, second)]
            for place in range(rotations + 1):
                codes[:, table, place] = codes[:, table, place] * (2 * width) + axes[place == turn + 1]
    return codes


def _place(rows: DataFrame, tables: int, rotations: int) -> DataFrame:
    """One row per vector and distinct bucket, with the vector, the number of
    its copies and all codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, values, lengths = usable_vectors(batch.column("vector"))
            ids = batch.column("id").cast(pa.int64()).to_numpy()[found]
            copies = batch.column("copies").to_numpy()[found]
            for dim in np.unique(lengths).tolist():
                some = lengths == dim
                vectors = values[np.repeat(some, lengths)].reshape(-1, dim)
                size = np.sqrt((vectors / np.maximum(np.abs(vectors).max(1, keepdims=True), 1e-300)) ** 2 @ np.ones(dim))
                live = size > 0
                vectors, own, many = vectors[live], ids[some][live], copies[some][live]
                vectors = vectors / np.abs(vectors).max(1, keepdims=True)
                vectors /= np.sqrt((vectors ** 2).sum(1, keepdims=True))
                codes = bucket_codes(vectors, tables, rotations)
                packed = [c.tobytes() for c in codes]
                plain = [v.tobytes() for v in vectors]
                for table in range(tables):
                    for place in range(rotations + 1):
                        new = (codes[:, table, :place] != codes[:, table, place:place + 1]).all(1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(new.sum(), dim, np.int32)), pa.array(np.full(new.sum(), table, np.int32)),
                             pa.array(codes[new, table, place]), pa.array(own[new]), pa.array(many[new]),
                             pa.array([plain[i] for i in np.flatnonzero(new)], pa.binary()),
                             pa.array([packed[i] for i in np.flatnonzero(new)], pa.binary())],
                            ["dim", "table", "code", "id", "copies", "vector", "codes"])

    return rows.mapInArrow(run, "dim int, table int, code bigint, id bigint, copies bigint, vector binary, codes binary")


def _verify(table: int, code: int, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray, codes: np.ndarray,
            halves: np.ndarray | None, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that this bucket is the first to find, one for
    each copy of the other vector, and the smallest id that links within the bucket reach. ``halves`` tells the two
    parts of a split bucket apart; only links between them count then."""
    n, step = len(ids), 512
    links, near = np.zeros(n, np.int64), ids.copy()
    close = np.zeros((n, n), bool)
    for lo in range(0, n, step):
        close[lo:lo + step] = vectors[lo:lo + step] @ vectors.T >= threshold
    np.fill_diagonal(close, False)
    if halves is not None:
        close &= halves[:, None] != halves
    for lo in range(0, n, step):
        a, b = np.nonzero(close[lo:lo + step])
        a += lo
        fresh = np.ones(len(a), bool)
        for t in range(table + 1):
            left = np.flatnonzero(fresh)
            if not len(left):
                break
            x, y = codes[a[left], t], codes[b[left], t]
            for i in range(x.shape[1]):
                for j in range(y.shape[1]):
                    same = x[:, i] == y[:, j]
                    fresh[left[same if t < table else same & (x[:, i] < code)]] = False
        np.add.at(links, a[fresh], copies[b[fresh]])
    while True:
        low = near.copy()
        for lo in range(0, n, step):
            reach = np.where(close[lo:lo + step], near, np.iinfo(np.int64).max).min(1)
            low[lo:lo + step] = np.minimum(low[lo:lo + step], reach)
        if (low == near).all():
            return links, near
        near = low


def _fold_equal(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` (id, vector) with the keys ``digest`` and ``salt``, and the
    equal vectors of each key folded: ``first`` (smallest id of all equal
    vectors), ``copies`` (how many there are) and ``vector``, which only the
    key that holds the smallest id has.

    Copies are folded by salt before they meet, so a vector that a third of
    all rows repeat is spread over the tasks. Rows without a usable vector get
    keys of their own, which no folded row has."""
    salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    usable = F.exists("vector", lambda x: x != 0) & F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.col("id").isNotNull()
    keyed = rows.withColumns({
        "digest": F.when(usable, F.sha2(F.array_join(F.col("vector").cast("array<string>"), ","), 256)),
        "salt": F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int")})
    parts = (keyed.where("digest IS NOT NULL").groupBy("digest", "salt")
             .agg(F.min(F.struct("id", "vector")).alias("least"), F.count("*").alias("n")).checkpoint())
    totals = parts.groupBy("digest").agg(F.min("least.id").alias("first"), F.sum("n").alias("copies"))
    folded = parts.join(totals, "digest").select(
        "digest", "salt", "first", "copies", F.when(F.col("first") == F.col("least.id"), F.col("least.vector")).alias("vector"))
    return keyed.select("id", F.coalesce("digest", F.col("id").cast("string")).alias("digest"), "salt"), folded


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id",
                           vector_col: str = "embedding", tables: int = 4, rotations: int = 3,
                           bucket_rows: int = 2048) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors
    found with a cosine of at least ``threshold``), ``component_id`` (smallest
    id that links reach, its own included) and ``kept`` (it is that id).

    Vectors that are null, empty or zero, or hold a null or non-finite
    component link with nothing, nor do vectors of different lengths. Ids
    should be distinct; a null id links with nothing and has no component.
    Equal vectors always link. Other columns are ignored.

    Every bucket counts only the links that no earlier bucket has found, and
    passes on one edge per linked vector instead of all pairs. A bucket of
    over ``bucket_rows`` vectors is cut into parts whose pairs are separate
    tasks, so no link is lost and no task holds a hot bucket. Choose
    ``rotations`` so that ``(2 * length) ** rotations`` is above the number of
    vectors; buckets then stay small."""
    shared_folder(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    members, folded = _fold_equal(rows)
    placed = _place(folded.where("vector IS NOT NULL").select(F.col("first").alias("id"), "copies", "vector"), tables, rotations)
    keys = ["dim", "table", "code"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in each_bucket(batches, keys):
            dim, table, code, i, j = (bucket.column(c)[0].as_py() for c in (*keys, "i", "j"))
            ids = bucket.column("id").to_numpy()
            unit = np.frombuffer(b"".join(bucket.column("vector").to_pylist())).reshape(len(ids), dim)
            codes = np.frombuffer(b"".join(bucket.column("codes").to_pylist()), np.int64).reshape(
                len(ids), tables, rotations + 1)
            links, near = _verify(table, code, ids, bucket.column("copies").to_numpy(), unit, codes, bucket.column("part").to_numpy() if i != j else None,
                                  threshold)
            told = (links > 0) | (near != ids)
            if told.any():
                yield pa.RecordBatch.from_arrays([pa.array(x[told]) for x in (ids, links, near)], ["id", "links", "near"])

    found = (deal_buckets(placed, keys, bucket_rows)
             .mapInArrow(verify, "id bigint, links bigint, near bigint").checkpoint())
    totals = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    told = (folded.drop("vector").join(totals, "first", "left").join(roots.withColumnRenamed("node", "first"), "first", "left")
            .select("digest", "salt", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "first").alias("component")))
    return (members.join(told, ["digest", "salt"], "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce("component", "id").eqNullSafe(F.col("id")).alias("kept")))
