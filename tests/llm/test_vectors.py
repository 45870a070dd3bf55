"""Vector search and near-duplicate vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from barsmith.llm.components import connected_components
from barsmith.llm.near_vectors import near_duplicate_vectors
from barsmith.llm.vector_search import top_inner_products

SCHEMA = "vec_id bigint, embedding array<float>, label int, id int, code int"
ODD = [None, [], [0.0] * 16, [1.0] * 15 + [None], [1.0] * 15 + [float("nan")], [float("inf")] * 16, [0.5] * 3]


def clusters(n=150, dim=16):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, dim))
    made = centres[draw.integers(0, 12, n)] + 0.12 * draw.normal(size=(n, dim))
    return np.concatenate([made, made[:5], 3 * made[5:8]]).astype(np.float32)


def table(spark, vectors, odd=()):
    rows = [*vectors.tolist(), *odd]
    return spark.createDataFrame([(i, v, 0, 1, 2) for i, v in enumerate(rows)], SCHEMA)


def test_search_equals_brute_force(spark):
    vectors = clusters()
    whole = np.floor(64 * vectors.astype(float)).astype(np.int64)
    found = top_inner_products(table(spark, vectors, ODD), F.col("vec_id") % 20 == 0, k=7, block_rows=40, query_rows=3)
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found.collect() if r.query_id < len(vectors))
    expected = []
    zero = len(vectors) + 2  # a vector of zeros takes part in the search
    whole = np.concatenate([whole, np.zeros((3, 16), np.int64)])
    ids = np.array([*range(len(vectors)), -1, -1, zero])
    for q in range(0, len(vectors), 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] not in (q, -1)][:7]
        expected += [(q, rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)]
    assert got == expected


def test_search_with_few_rows(spark):
    rows = table(spark, clusters()[:3])
    assert top_inner_products(rows, F.col("vec_id") == 0).count() == 2
    assert top_inner_products(rows.where("false"), F.lit(True)).count() == 0


def test_links_equal_brute_force(spark):
    vectors = clusters()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    for bucket_rows in (2048, 8):  # whole buckets, then split ones
        got = {r.vec_id: r for r in near_duplicate_vectors(table(spark, vectors, ODD), bucket_rows=bucket_rows).collect()}
        assert len(got) == len(vectors) + len(ODD)
        links = np.array([got[i].n_links for i in range(len(vectors))])
        assert (links <= close.sum(1) - 1).all() and links.sum() >= 0.98 * (close.sum() - len(vectors))
        assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(got)))
        assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert near_duplicate_vectors(table(spark, vectors).where("false")).count() == 0


def test_equal_vectors_count_each_copy(spark):
    """Made-up case: one vector fills most of the table, beside a near copy
    and two strangers."""
    hot, near = [1.0] * 16, [1.0] * 15 + [1.01]
    rows = [[1.0] + [0.0] * 15, near, *[hot] * 20_000, [0.0] * 15 + [1.0]]
    got = near_duplicate_vectors(table(spark, np.array(rows, np.float32)))
    told = {tuple(r) for r in got.select(F.when(F.col("vec_id").between(2, 20_001), -1).otherwise(F.col("vec_id")),
                                         "n_links", "component_id", "kept").collect()}
    assert told == {(0, 0, 0, True), (1, 20_000, 1, True), (-1, 20_000, 1, False), (20_002, 0, 20_002, True)}


def test_components_of_chains_and_stars(spark):
    draw = np.random.default_rng(9)
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(500, 500 + i) for i in range(1, 50)]
    links = [(int(a), int(b)) for a, b in draw.permutation(chain + star + [(7, 7), (9, 8), (8, 9)])]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, **{500 + i: 500 for i in range(1, 50)}, 9: 8}


def test_large_components_rank_by_their_size(spark):
    rows = [(0, [1.0, 1.0]), (1, [200_000.0, 0.0]), (2, [300_000.0, 0.0]), (3, [3e9, -1.0]), (4, [-3e9, 5.0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = top_inner_products(df, F.col("vec_id") == 0, k=3).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 64 * 64 * (3 * 10**9 - 1)), (2, 64 * 64 * 300_000), (1, 64 * 64 * 200_000)]
