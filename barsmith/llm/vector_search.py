"""Exact top-k search by inner product with a vector-approximation file.

Vectors are kept in blocks, each with a small file of quantised cells beside
the exact integers. A query first scans the cells, which bound every score,
and then reads exact vectors in the order of their bounds until its k-th best
score is certain."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.vectors import usable_vectors
from barsmith.sources.tables import shared_folder

_LIMIT = float(1 << 62)  # scores must stay below, to fit 64-bit integers
_BLOCK = "dim int, block bigint, ids binary, exact binary, cells binary, low binary, width binary"


def _blocks(rows: DataFrame, scale: float, size: int, cell_bits: int) -> DataFrame:
    """Pack (id, vector) rows into blocks of at most ``size`` vectors of one
    length. Along each dimension a block has ``2 ** cell_bits`` equal cells."""

    def pack(dim: int, number: int, ids: np.ndarray, exact: np.ndarray) -> pa.RecordBatch:
        low = exact.min(0)
        width = (exact.max(0) - low) // (1 << cell_bits) + 1
        block = {"dim": dim, "block": (TaskContext.get().partitionId() << 32) + number, "ids": ids.tobytes(),
                 "exact": exact.astype("<i8" if np.abs(exact).max() >> 31 else "<i4").tobytes(), "cells": ((exact - low) // width).astype(np.uint8).tobytes(),
                 "low": low.tobytes(), "width": width.tobytes()}
        return pa.RecordBatch.from_arrays([pa.array([v]) if k != "dim" else pa.array([v], pa.int32())
                                           for k, v in block.items()], list(block))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        number = 0
        for batch in batches:
            ids = batch.column("id").cast(pa.int64()).to_numpy()
            found, values, lengths = usable_vectors(batch.column("vector"))
            whole = np.floor(scale * values)
            if (np.abs(whole) >= _LIMIT).any():
                raise ValueError("a vector component is too large for 64-bit scores")
            whole = whole.astype(np.int64)
            for dim in np.unique(lengths).tolist():
                some = np.repeat(lengths == dim, lengths)
                old = waiting.get(dim, (np.zeros(0, np.int64), np.zeros((0, dim), np.int64)))
                have = (np.concatenate([old[0], ids[found[lengths == dim]]]),
                        np.concatenate([old[1], whole[some].reshape(-1, dim)]))
                while len(have[0]) >= size:
                    yield pack(dim, number, have[0][:size], have[1][:size])
                    number, have = number + 1, (have[0][size:], have[1][size:])
                waiting[dim] = have
        for dim, (ids, exact) in waiting.items():
            if len(ids):
                yield pack(dim, number, ids, exact)
                number += 1

    return rows.mapInArrow(run, _BLOCK)


def _integers(data: bytes, rows: int, dim: int) -> np.ndarray:
    """Vectors of a block, kept as 32-bit integers where they fit."""
    return np.frombuffer(data, f"<i{len(data) // (rows * dim)}").reshape(rows, dim)


def _search(block: dict, query_ids: np.ndarray, queries: np.ndarray, k: int,
            held: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``k`` best vectors (ids, scores) for each query among those ``held``
    and those of a block."""
    ids, dim = np.frombuffer(block["ids"], np.int64), block["dim"]
    low, width = np.frombuffer(block["low"], np.int64), np.frombuffer(block["width"], np.int64)
    cells = np.frombuffer(block["cells"], np.uint8).reshape(-1, dim)
    exact = _integers(block["exact"], len(ids), dim)
    # A score lies within ``slack`` of the score of the cell's middle, which is rounded.
    middle = queries.astype(float) @ (low + cells * width + (width - 1) / 2).T
    size = np.abs(queries.astype(float)) @ np.maximum(np.abs(low), np.abs(low + (cells.max(0) + 1) * width)).astype(float)
    if size.max() >= _LIMIT:
        raise ValueError("a score is too large for a 64-bit integer")
    slack = np.abs(queries.astype(float)) @ ((width - 1) / 2) + size * (dim * 2.0 ** -50)
    order = np.argsort(ids, kind="stable")
    at = np.minimum(np.searchsorted(ids[order], query_ids), len(ids) - 1)
    own = np.flatnonzero(ids[order[at]] == query_ids)
    middle[own, order[at[own]]] = -np.inf
    out = []
    kth = np.partition(middle, -k, axis=1)[:, -k] if k < len(ids) else np.full(len(queries), -np.inf)
    for i, query in enumerate(queries.astype(np.int64)):
        near = np.flatnonzero((middle[i] >= kth[i] - 2 * slack[i]) & (middle[i] > -np.inf))
        near = near[np.argsort(-middle[i, near], kind="stable")]
        (best, scores), read = held[i], 0
        while read < len(near) and (len(best) < k or middle[i, near[read]] + slack[i] >= scores[-1]):
            step = near[read:read + 4 * k]
            best = np.concatenate([best, ids[step]])
            scores = np.concatenate([scores, exact[step].astype(np.int64) @ query])
            top = np.lexsort((best, -scores))[:k]
            best, scores, read = best[top], scores[top], read + len(step)
        out.append((best, scores))
    return out


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
                       id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = 4096,
                       query_rows: int = 1024, cell_bits: int = 5, group_blocks: int = 4) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner
    products: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go
    to the smaller id, and all other rows if there are fewer than ``k``.

    A component x counts as ``floor(scale * x)``; a score that could exceed
    2**62 is an error. Vectors
    that are null or empty or hold a null or non-finite component take no
    part, nor do rows without an id; vectors of different lengths aren't
    compared. Rows that share an id count once, with the smallest vector.
    Other columns are ignored; an empty table gives no rows.

    A block of queries meets about ``group_blocks`` blocks' worth of vectors in a
    task, one block at a time, and takes its best scores along. So memory depends
    on the block sizes alone, and rows between tasks on the number of vectors."""
    shared_folder(vectors.sparkSession)
    rows = (vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
            .groupBy("id").agg(F.min("vector").alias("vector")))
    data = _blocks(rows, scale, block_rows, cell_bits).checkpoint()
    chosen = rows.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
    asked = _blocks(chosen, scale, query_rows, cell_bits).select(
        "dim", F.col("block").alias("asked"), F.col("ids").alias("query_ids"), F.col("exact").alias("queries")).checkpoint()
    total = data.agg(F.sum(F.octet_length("ids") / 8)).first()[0] or 0
    groups = max(1, round(total / (group_blocks * block_rows)))
    pairs = data.select("dim", "block").join(asked.select("dim", "asked"), "dim")
    met = (pairs.withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups))).drop("dim")
           .join(asked.drop("dim"), "asked").join(data, "block"))

    def search(pairs: pa.Table) -> pa.Table:
        held = None
        for batch in pairs.to_batches(max_chunksize=1):
            row = batch.to_pylist()[0]
            query_ids = np.frombuffer(row["query_ids"], np.int64)
            held = held or [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)
            held = _search(row, query_ids, _integers(row["queries"], len(query_ids), row["dim"]), k, held)
        asked_by = np.repeat(query_ids, [len(ids) for ids, _ in held])
        return pa.table([asked_by, *(np.concatenate(x) for x in zip(*held, strict=True))], ["query_id", "vec_id", "score"])

    best = met.groupBy("asked", "group").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
