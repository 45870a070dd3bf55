"""Near-duplicate texts by consistent weighted sampling of TF-IDF shingles."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm import scan
from barsmith.llm.buckets import deal_buckets, each_bucket
from barsmith.llm.components import connected_components
from barsmith.sources.tables import shared_folder

_COUNTERS, _HASHES = 1 << 16, 2
_ID = np.uint64((1 << 48) - 1)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text (the whole text if it has
    fewer): text number, 48-bit shingle id and occurrences, sorted by both.
    A text without words has none."""
    data, offsets = scan.utf8(texts)
    starts, ends, upto = scan.words(data, offsets)
    count = np.diff(upto)
    last = np.maximum(count - size, 0)  # of the starts of shingles, within a text
    text = np.repeat(np.arange(len(texts)), np.where(count > 0, last + 1, 0))
    at = np.arange(len(text)) - np.repeat(np.cumsum(np.where(count > 0, last + 1, 0)), np.where(count > 0, last + 1, 0)) \
        + np.repeat(last + 1 + upto[:-1], np.where(count > 0, last + 1, 0))
    words = scan.span_hashes(data, starts, ends)
    joined = np.zeros(len(text), np.uint64)
    for i in range(size):
        inside = at + i < upto[text + 1]
        word = words[np.minimum(at + i, max(len(words) - 1, 0))] if len(words) else joined
        joined = np.where(inside, scan.mix64(joined * np.uint64(3) + word), joined)
    key = np.sort((text.astype(np.uint64) << np.uint64(48)) | (joined & _ID))
    new = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[1:] != key[:-1]]))
    return (key[new] >> np.uint64(48)).astype(np.int64), key[new] & _ID, np.diff(np.append(new, len(key)))


def _counters(ids: np.ndarray) -> list[np.ndarray]:
    return [((ids * np.uint64(m)) >> np.uint64(20)) & np.uint64(_COUNTERS - 1)
            for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def document_frequencies(docs: DataFrame, text_col: str, size: int) -> tuple[np.ndarray, int]:
    """A count-min sketch of the number of texts that hold each shingle, over
    all texts, and the number of texts. The sketch has a fixed size; its error
    is a fixed share of all shingles, so it tells common shingles from the
    rest at any corpus size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, texts = np.zeros((_HASHES, _COUNTERS), np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for lo, hi in scan.chunks(batch.column(0)):
                _, ids, _ = shingles(batch.column(0)[lo:hi], size)
                for row, slot in zip(table, _counters(ids), strict=True):
                    row += np.bincount(slot.astype(np.int64), minlength=_COUNTERS)
        used = np.flatnonzero(table.ravel())
        yield pa.RecordBatch.from_pydict({"slot": np.append(used, -1), "n": np.append(table.ravel()[used], texts)})

    sums = docs.select(text_col).mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    slot, n = sums.column("slot").to_numpy(), sums.column("n").to_numpy()
    table = np.zeros(_HASHES * _COUNTERS, np.int64)
    table[slot[slot >= 0]] = n[slot >= 0]
    return table.reshape(_HASHES, _COUNTERS), int(n[slot < 0].sum())


def weights(ids: np.ndarray, times: np.ndarray, frequencies: np.ndarray, texts: int, damping: float = 20.0) -> np.ndarray:
    """TF-IDF weights: (1 + ln occurrences) * (damping + ln(texts / texts with
    the shingle)). With a large ``damping`` all shingles weigh nearly alike."""
    known = np.minimum(*[row[slot.astype(np.int64)] for row, slot in zip(frequencies, _counters(ids), strict=True)])
    return (1 + np.log(times)) * (damping + np.log(max(texts, 1) / np.clip(known, 1, max(texts, 1))) + 0.1)


def _tables(seed: int = 11) -> tuple[np.ndarray, ...]:
    draw = np.random.default_rng(seed)
    return (draw.gamma(2, 1, 4096).astype(np.float32), np.log(draw.gamma(2, 1, 4096)).astype(np.float32),
            draw.random(4096, np.float32))


def samples(text: np.ndarray, ids: np.ndarray, weight: np.ndarray, hashes: int) -> np.ndarray:
    """Consistent weighted samples, one column per text that has shingles
    (``text`` is sorted): two texts agree in a row with a probability equal to
    their weighted Jaccard similarity.

    For each hash a shingle of weight w draws r, c ~ Gamma(2, 1) and b ~
    U(0, 1) from its id; with t = floor(ln w / r + b) the shingle with the
    least ln c - r (t - b + 1) is the sample. That value names the shingle and
    t, so it serves as the sample itself."""
    rate, cost, shift = _tables()
    first = np.flatnonzero(np.concatenate([np.ones(min(len(text), 1), bool), text[1:] != text[:-1]]))
    level, out = np.log(weight).astype(np.float32), np.zeros((hashes, len(first)), np.float32)
    odd = np.random.default_rng(5).integers(1 << 62, 1 << 63, hashes, np.uint64) * np.uint64(2) + np.uint64(1)
    spread = scan.mix64(ids)
    for i in range(hashes if len(first) else 0):
        draw = spread * odd[i]
        r, b = rate[draw >> np.uint64(52)], shift[(draw >> np.uint64(40)) & np.uint64(4095)]
        t = np.floor(level / r + b)
        value = cost[(draw >> np.uint64(28)) & np.uint64(4095)] - r * (t - b + 1)
        out[i] = np.minimum.reduceat(value, first)
    return out


def _signatures(docs: DataFrame, size: int, hashes: int, frequencies: np.ndarray, texts: int) -> DataFrame:
    """``id``, ``digest`` of the text and ``signature`` of every text that has
    words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in scan.chunks(batch.column("text")):
                part = batch.slice(lo, hi - lo)
                text, ids, times = shingles(part.column("text"), size)
                drawn = samples(text, ids, weights(ids, times, frequencies, texts), hashes).T.copy()
                some = pa.array(np.unique(text))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(some),
                     pa.array([hashlib.blake2b(t.encode(), digest_size=16).digest()
                               for t in part.column("text").take(some).to_pylist()], pa.binary()),
                     pa.array([row.tobytes() for row in drawn], pa.binary())], ["id", "digest", "signature"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, digest binary, signature binary")


def _similar(pairs: DataFrame, texts: DataFrame, size: int, threshold: float, frequencies: np.ndarray,
             total: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts reach the weighted Jaccard
    similarity ``threshold``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in scan.chunks(batch.column("text_a"), 1 << 20):
                part = batch.slice(lo, hi - lo)
                keys, weight, sums = [], [], np.zeros(hi - lo)
                for side in ("text_a", "text_b"):
                    row, ids, times = shingles(part.column(side), size)
                    keys.append((row.astype(np.uint64) << np.uint64(48)) | ids)
                    weight.append(weights(ids, times, frequencies, total))
                    sums += np.bincount(row, weight[-1], hi - lo)
                both, a, b = np.intersect1d(*keys, assume_unique=True, return_indices=True)
                common = np.bincount((both >> np.uint64(48)).astype(np.int64), np.minimum(weight[0][a], weight[1][b]), hi - lo)
                close = pa.array(np.flatnonzero(common >= threshold * (sums - common)))
                yield pa.RecordBatch.from_arrays([part.column(c).take(close) for c in "ab"], ["a", "b"])

    sides = [texts.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]
    kind = texts.schema["id"].dataType.simpleString()
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(verify, f"a {kind}, b {kind}")


def near_duplicate_texts(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 5, bands: int = 12, band_rows: int = 4,
                         bucket_rows: int = 2048) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id`` (smallest id of
    its group of near-duplicates, its own included), ``kept`` (it is that id)
    and ``copies`` (rows with exactly its text, itself included).

    Texts link when the weighted Jaccard similarity of their runs of
    ``shingle_words`` words is at least ``threshold``. Groups are what links
    join. The damped TF-IDF weights keep common and rare runs nearly alike.
    Candidates share the samples of a band. These draw by the same weights, so
    copies find each other by their similarity however large their group is.

    Null and empty texts, texts without words and rows with a null id are in
    no group. Ids should be distinct integers. Other columns are ignored.

    Exact copies are one text throughout. Within a bucket all texts are first
    verified against the smallest id; only texts that stay in different groups
    are then compared with each other inside their bucket, which passes on one
    link for two groups. So a group of n near-copies makes about n rows."""
    shared_folder(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    frequencies, total = document_frequencies(rows, "text", shingle_words)
    signed = _signatures(rows.where("id IS NOT NULL"), shingle_words, bands * band_rows, frequencies, total).checkpoint()
    distinct = signed.groupBy("digest").agg(F.min("id").alias("id"), F.min("signature").alias("signature"),
                                            F.count("*").alias("copies"))
    width = 4 * band_rows
    members = distinct.select("id", "signature", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")).withColumn(
        "bucket", F.xxhash64(F.expr(f"substring(signature, band * {width} + 1, {width})")))
    keys = ["band", "bucket"]
    pivots = members.groupBy(*keys).agg(F.min("id").alias("pivot"), F.count("*").alias("n")).where("n > 1").drop("n")
    shared = members.join(pivots, keys).checkpoint()
    texts = rows.join(shared.select("id").distinct(), "id").groupBy("id").agg(F.min("text").alias("text")).checkpoint()
    star = shared.where("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct()
    links = _similar(star, texts, shingle_words, threshold, frequencies, total).checkpoint()

    groups = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("grp"))
    placed = shared.drop("pivot").join(groups, "id", "left").withColumn("grp", F.coalesce("grp", "id"))
    mixed = placed.groupBy(*keys).agg(F.min("grp").alias("lo"), F.max("grp").alias("hi")).where("lo <> hi").select(*keys)
    least = threshold - 4 * (threshold * (1 - threshold) / (bands * band_rows)) ** 0.5  # four standard errors

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in each_bucket(batches, keys):
            ids, group, part = (bucket.column(c).to_numpy() for c in ("id", "grp", "part"))
            drawn = np.frombuffer(b"".join(bucket.column("signature").to_pylist()), np.float32).reshape(len(ids), -1)
            names, count = np.unique(group, return_counts=True)
            apart = bucket.column("i")[0] != bucket.column("j")[0]
            owner = None
            for at in np.flatnonzero(group != names[count.argmax()]):  # the largest group needs no turn of its own
                near = (group != group[at]) & ((part != part[at]) | (not apart)) & ((drawn == drawn[at]).mean(1) >= least)
                if not near.any():
                    continue
                if owner is None:
                    owner, runs, times = shingles(bucket.column("text").combine_chunks(), shingle_words)
                    weight = weights(runs, times, frequencies, total)
                    size, upto = np.bincount(owner, weight, len(ids)), np.searchsorted(owner, np.arange(len(ids) + 1))
                mine, mass = runs[upto[at]:upto[at + 1]], weight[upto[at]:upto[at + 1]]
                some = near[owner]
                spot = np.minimum(np.searchsorted(mine, runs[some]), len(mine) - 1)
                common = np.bincount(owner[some], np.where(mine[spot] == runs[some], np.minimum(mass[spot], weight[some]), 0),
                                     len(ids))
                linked = np.flatnonzero(near & (common >= threshold * (size + size[at] - common)))
                linked = linked[np.unique(group[linked], return_index=True)[1]]  # one link joins two groups
                if len(linked):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(np.full(len(linked), ids[at]))], ["a", "b"])

    rest = deal_buckets(placed.join(mixed, keys).join(texts, "id"), keys, bucket_rows)
    links = links.union(rest.mapInArrow(across, "a bigint, b bigint"))
    groups = connected_components(links)
    classes = (distinct.select("digest", F.col("id").alias("node"), "copies").join(groups, "node", "left")
               .select("digest", F.coalesce("component", "node").alias("class_id"), "copies"))
    found = signed.select("id", "digest").join(classes, "digest").drop("digest")
    return (rows.select("id").join(found, "id", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("class_id", "id").eqNullSafe(F.col("id")).alias("kept"),
                    F.coalesce("copies", F.lit(1)).alias("copies")))
