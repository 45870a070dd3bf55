"""Sharding, mixing and the corpus pipeline."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barsmith.llm.mixing import mix_sources, mixing_schedule
from barsmith.llm.sharding import Shard, assign_shards, topology, tree_shard

SCHEMA = "doc_id bigint, text string, source string, _slice int, shard int, copies int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, 0, 1, 2) for i, t, s in rows], SCHEMA)


def test_new_shards_take_rows_only_into_themselves(spark):
    keys = spark.range(4000)
    for n in (1, 7, 8, 9, 40):  # within a rack, a full region, a new region
        moved = keys.select(tree_shard(F.col("id"), topology(n)).alias("a"), tree_shard(F.col("id"), topology(n + 1)).alias("b")).where("a <> b")
        assert moved.where(F.col("b") != n).count() == 0 and moved.count() > 0


def test_weights_set_shares(spark):
    shards = [Shard(0, 0, 0, 1), Shard(1, 0, 0, 3), Shard(2, 1, 1, 4), Shard(3, 1, 1, 0)]
    share = {r.s: r["count"] / 20000 for r in spark.range(20000).groupBy(tree_shard(F.col("id"), shards).alias("s")).count().collect()}
    assert set(share) == {0, 1, 2} and all(abs(share[i] - w / 8) < 0.02 for i, w in enumerate((1, 3, 4)))


def test_slots_are_gapless(spark):
    rows = [(i, "same text" if i % 3 else "é" * i, None) for i in range(300)] + [(None, None, None), (5, None, None), (5, None, None)]
    out = assign_shards(table(spark, rows), 6, slices=4).collect()
    assert len(out) == len(rows)
    for shard in range(6):
        slots = sorted(r.slot for r in out if r.shard == shard)
        assert slots == list(range(len(slots)))
    one = next(r for r in out if r.doc_id == 3)
    assert (one.size, one.text_crc32) == (22, zlib.crc32("ééé".encode()))
    assert assign_shards(table(spark, []), 6).count() == 0


def targets(sizes, weights=(1, 2, 3), most=3):
    """Re-share the excess of capped sources until none is left."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    out, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return {**out, **share}
        for s in over:
            out[s] = most * sizes[s]
            open_.remove(s)
        left = sum(sizes.values()) - sum(out.values())
    return out


def test_sources_reach_their_targets(spark):
    rows, sizes = [], {}
    for k, (source, n) in enumerate([("big", 300), ("a", 10), ("b", 80), (None, 15), ("Z", 50), ("é", 40)]):
        for i in range(n):
            words = 1 + (i * 7 + k) % 12
            rows.append((1000 * k + i, "w " * words, source))
            sizes[source] = sizes.get(source, 0) + words
    rows += [(90001, None, "a"), (90002, "", "big")]
    plan = mixing_schedule(table(spark, rows), slices=16).collect()
    assert len(plan) == len(rows) and all(0 <= r.copies <= 3 for r in plan)
    expected = targets(sizes)
    for source, target in expected.items():
        mine = [r for r in plan if r.source == source]
        assert abs(mine[0].target - target) < 1e-6 and mine[0].source_size == sizes[source]
        assert abs(sum(r.size * r.copies for r in mine) - target) <= 13
    again = {r.doc_id: r.copies for r in mixing_schedule(table(spark, rows).repartition(7), slices=16).collect()}
    assert again == {r.doc_id: r.copies for r in plan}
    mixed = mix_sources(table(spark, rows), slices=16)
    assert mixed.columns == table(spark, rows).columns
    counts = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {i: c for i, c in again.items() if c}


def test_every_stretch_holds_the_target_mix(spark):
    rows = [(i, "word", "big" if i < 400 else "small") for i in range(440)]
    mixed = [r.source for r in mix_sources(table(spark, rows), slices=16).collect()]
    assert len(mixed) == 440
    assert all(abs(mixed[at:at + 110].count("small") - 30) <= 2 for at in range(0, 440, 110))  # 40 texts, three times


def test_mixing_without_words(spark):
    assert [r.copies for r in mixing_schedule(table(spark, [(1, None, "a"), (2, "", None)])).collect()] == [1, 1]
    assert mixing_schedule(table(spark, [])).count() == 0


@pytest.mark.parametrize("toxic", [None, 1])
def test_labels_of_one_class_drop_no_document(spark, tmp_path, toxic):
    rows = [(i, f"plain text {i}", "en", "web", 12) for i in range(50)] + [(50, None, None, None, None), (51, "", "en", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    labels = spark.createDataFrame([(i, toxic) for i in range(50) if toxic], "doc_id bigint, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == len(rows)


def test_pipeline_stages(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**9, "", "en", None, 0)], docs.schema)
    docs, kept = docs.union(odd).checkpoint(), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf).checkpoint()
        assert docs.columns == odd.columns
        kept.append(docs.count())
    assert 202 >= kept[0] >= kept[1] == kept[2] > 100
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf)
    assert tokens.count() == kept[3] and tokens.where("NOT lossless").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd.where("false"), sf).count() == 0
