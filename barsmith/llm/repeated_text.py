"""Remove passages that earlier documents already hold.

Every window of consecutive words has an anchor: the run of four words in it
with the least hash. Equal windows have equal anchors, so text around an anchor
that several documents share goes to one shard, and a full-text index of the
shard finds the earliest document of each window."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm import scan
from barsmith.llm.fm_index import FmIndex
from barsmith.sources.tables import shared_folder

_GRAM = 4
_HOT = np.int64(1)  # lowest bit of an anchor in a document's list: held by very many documents


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = scan.utf8(texts)
    starts, ends, upto = scan.words(data, offsets)
    return scan.span_hashes(data, starts, ends), upto


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all spans, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def word_numbers(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of the texts, equal for equal words alone, and the
    number of words of each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, ends, upto = scan.words(data, np.cumsum([0, *map(len, texts)]))
    _, first, number = np.unique(scan.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    size, like = ends - starts, first[number]
    if not (np.array_equal(size, size[like]) and np.array_equal(data[_spans(starts, size)], data[_spans(starts[like], size)])):
        known: dict[bytes, int] = {}  # two words share a hash
        raw = data.tobytes()
        number = np.array([known.setdefault(raw[a:b], len(known)) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.int64)
    return number, np.diff(upto)


def _run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    out = words[:max(0, len(words) - size + 1)].copy()
    for i in range(1, size):
        out = scan.mix64(out * np.uint64(3) + words[i:len(words) - size + 1 + i])
    return out


def _anchors(words: np.ndarray, upto: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first word and anchor of every window. Anchors have 48 bits;
    two runs that share one only bring more text together."""
    least, have, want = _run_hashes(words, _GRAM), 1, window - _GRAM + 1
    while have < want:
        step = min(have, want - have)
        least = np.minimum(least[:len(least) - step], least[step:])
        have += step
    count = np.maximum(np.diff(upto) - window + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    at = np.arange(len(text)) + np.repeat(upto[:-1] - np.cumsum(count) + count, count)
    return text, at, (least[at] >> np.uint64(16)).view(np.int64) & ~_HOT


def _runs(new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last position of the runs that ``new`` starts."""
    lo = np.flatnonzero(new)
    return lo, np.append(lo, len(new))[1:]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Marks rows that differ from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _anchor_rows(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, doc, more): an anchor, a document that has it, and the other
    documents of the same batch that have it, so a common anchor is one row a
    batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column("id").to_numpy(), []
            for lo, hi in scan.chunks(batch.column("text")):
                text, _, anchor = _anchors(*_word_hashes(batch.column("text")[lo:hi]), window)
                new = _starts(text, anchor)
                found.append((anchor[new], ids[lo + text[new]]))
            anchor, doc = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else ((), ())))
            order = np.lexsort((doc, anchor))
            anchor, doc = anchor[order], doc[order]
            new = _starts(anchor, doc)
            anchor, doc = anchor[new], doc[new]
            first = _starts(anchor)
            offsets = np.append(0, np.cumsum(np.diff(np.append(np.flatnonzero(first), len(doc))) - 1)) * 8
            more = pa.Array.from_buffers(pa.binary(), int(first.sum()), [
                None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(doc[~first].tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(anchor[first]), pa.array(doc[first]), more], ["anchor", "doc", "more"])

    return docs.mapInArrow(run, "anchor bigint, doc bigint, more binary")


def _shared_anchors(rows: DataFrame) -> DataFrame:
    """(doc, anchor) for every anchor that several documents have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            have = pa.Table.from_batches([batch])
            have = have if rest is None else pa.concat_tables([rest, have]).combine_chunks()
            yield from told(have, len(have) - 1)
            anchor = have.column("anchor").to_numpy()
            keep = 2 if len(have) > 1 and anchor[-1] == anchor[-2] else 1
            rest = have[len(have) - keep:]  # the last row waits for its neighbour
            if keep == 2:
                rest = rest.set_column(2, "more", pa.chunked_array([[b"", rest.column("more")[1].as_py()]], pa.binary()))
        if rest is not None:
            yield from told(rest, len(rest))

    def told(have: pa.Table, stop: int) -> Iterator[pa.RecordBatch]:
        anchor, doc = have.column("anchor").to_numpy(), have.column("doc").to_numpy()
        more = have.column("more").to_pylist()
        size = np.fromiter(map(len, more), np.int64, len(more)) // 8
        same = np.zeros(len(anchor) + 1, bool)
        same[1:-1] = anchor[1:] == anchor[:-1]
        shared = (same[:-1] | same[1:] | (size > 0)) & (np.arange(len(anchor)) < stop)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([doc[shared], np.frombuffer(b"".join(m for m, s in zip(more, shared, strict=True) if s), np.int64)])),
             pa.array(np.concatenate([anchor[shared], np.repeat(anchor[shared], size[shared])]))], ["doc", "anchor"])

    return rows.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc bigint, anchor bigint")


def _packed(docs: DataFrame) -> DataFrame:
    """``id`` and compressed ``text``, so that moving texts costs less."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", compression_level=6)
        for batch in batches:
            raw = [t.encode() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(r) for r in raw], pa.int64()),
                 pa.array([codec.compress(r, asbytes=True) for r in raw], pa.binary())], ["id", "bytes", "packed"])

    return docs.mapInArrow(run, "id bigint, bytes bigint, packed binary")


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of a batch with their texts."""
    size, packed = batch.column("bytes").to_numpy(), batch.column("packed")
    upto, at = np.cumsum(size), 0
    while at < len(size):
        stop = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + (1 << 20), side="right")))
        yield batch.slice(at, stop - at), pa.array(
            [pa.decompress(p, int(n), "zstd", asbytes=True).decode() for p, n in
             zip(packed[at:stop].to_pylist(), size[at:stop], strict=True)], pa.string())
        at = stop


def _passages(texts: DataFrame, window: int) -> DataFrame:
    """Text around shared anchors: (shard, doc, first word, text). Around
    an anchor of very many documents every window goes its own way."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, text_column in _unpacked(whole):
                data, offsets = scan.utf8(text_column)
                starts, stops, upto = scan.words(data, offsets)
                words = scan.span_hashes(data, starts, stops)
                text, at, anchor = _anchors(words, upto, window)
                lists = batch.column("anchors")
                listed = lists.flatten().to_numpy()
                owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
                # Look up (text, anchor) pairs through one sorted array of hashes.
                key = scan.mix64(listed.view(np.uint64) & ~np.uint64(1)) + owner.astype(np.uint64)
                order = np.argsort(key)
                mine = scan.mix64(anchor.view(np.uint64)) + text.astype(np.uint64)
                spot = np.minimum(np.searchsorted(key[order], mine), max(len(key) - 1, 0))
                known = key[order][spot] == mine
                hot = (listed[order][spot] & _HOT == 1)[known]
                text, at, anchor = text[known], at[known], anchor[known]
                new = _starts(text, anchor, at - np.arange(len(at))) | hot
                lo, hi = _runs(new)
                first, size = at[lo], at[hi - 1] - at[lo] + window
                shard = np.where(hot[lo], _run_hashes(words, window)[first].view(np.int64), anchor[lo])
                begin, length = starts[first], stops[first + size - 1] - starts[first]
                ends = np.append(0, np.cumsum(length)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(batch.column("id").to_numpy()[text[lo]]),
                     pa.array((first - upto[text[lo]]).astype(np.int32)),
                     pa.Array.from_buffers(pa.binary(), len(lo), [None, pa.py_buffer(ends), pa.py_buffer(data[_spans(begin, length)])])],
                    ["shard", "doc", "at", "words"])

    return texts.mapInArrow(run, "shard bigint, doc bigint, at int, words binary")


def earliest_documents(passages: list[bytes], doc: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of every passage, end to end, the smallest document
    that has its words; and the number of words of each passage."""
    known: dict[bytes, int] = {}
    same = np.fromiter((known.setdefault(p, len(known)) for p in passages), np.int64, len(passages))
    words, size = word_numbers([*known])
    ends, first = np.cumsum(size), np.arange(len(size))
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, same, doc)
    # Index the distinct passages, each closed by the symbol 0.
    length = size[first] + 1
    stop = np.cumsum(length)
    take = np.repeat((ends - size)[first] - stop + length, length) + np.arange(stop[-1])
    sequence = words[np.minimum(take, len(words) - 1)] + 1
    sequence[stop - 1] = 0
    index = FmIndex(sequence, depth=window)
    owner = np.repeat(np.arange(len(first)), length)
    count = length - window  # windows of each distinct passage
    begin = np.repeat(stop - length - np.cumsum(count) + count, count) + np.arange(count.sum())
    out = least[owner[begin]]
    # Search from the last word back; a range of one is the passage itself.
    live, symbol = np.arange(len(begin)), sequence[begin + window - 1]
    lo, hi = index.starts[symbol], index.starts[symbol + 1]
    for i in reversed(range(window - 1)):
        more = hi - lo > 1
        live, lo, hi = live[more], lo[more], hi[more]
        lo, hi = index.extend(sequence[begin[live] + i], lo, hi)
    if len(live):
        ranges, which = np.unique(lo, return_inverse=True)
        last = np.zeros(len(ranges), np.int64)
        last[which] = hi
        edges = np.ravel(np.column_stack([ranges, last]))
        docs = np.append(least[owner[index.order]], np.iinfo(np.int64).max)
        out[live] = np.minimum.reduceat(docs, edges)[::2][which]
    each = count[same]
    upto = np.cumsum(count) - count
    return out[_spans(upto[same], each)], size[same]


def _repeats(passages: DataFrame, window: int, index_words: int) -> DataFrame:
    """(doc, lo, hi): words of windows that a smaller document has, too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            have = pa.Table.from_batches([batch])
            rest = have if rest is None else pa.concat_tables([rest, have])
            if rest.column("words").nbytes >= 6 * index_words:
                rest = rest.combine_chunks()
                yield search(rest)
                # The last shard may go on: keep the first document of each of its passages.
                shard = rest.column("shard").to_numpy()
                last = rest[int(np.searchsorted(shard, shard[-1])):]
                seen: dict[bytes, int] = {}
                for i, w in enumerate(last.column("words").to_pylist()):
                    seen.setdefault(w, i)
                rest = last.take(pa.array(list(seen.values())))
        if rest is not None and len(rest):
            yield search(rest.combine_chunks())

    def search(have: pa.Table) -> pa.RecordBatch:
        raw = have.column("words").to_pylist()
        doc, at = have.column("doc").to_numpy(), have.column("at").to_numpy()
        earliest, size = earliest_documents(raw, doc, window)
        count = size - window + 1
        passage = np.repeat(np.arange(len(raw)), count)
        word = np.repeat(at - np.cumsum(count) + count, count) + np.arange(len(passage))
        hit = earliest < doc[passage]
        passage, word = passage[hit], word[hit]
        lo, hi = _runs(_starts(passage, word - np.arange(len(word))))
        return pa.RecordBatch.from_arrays([pa.array(doc[passage[lo]]), pa.array(word[lo].astype(np.int32)),
                                           pa.array((word[hi - 1] + window).astype(np.int32))], ["doc", "lo", "hi"])

    return (passages.repartition("shard").sortWithinPartitions("shard", "doc")
            .mapInArrow(run, "doc bigint, lo int, hi int"))


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                   hot_documents: int = 1024, index_words: int = 1 << 20) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    ``kept_sha256`` (digest of the kept words) and ``kept_text`` (the kept
    words joined by blanks).

    A word goes when a window of ``window`` words around it also starts in a
    document with a smaller id. Windows are judged on the texts as given.
    Null and empty texts have no words. A null id is neither smaller nor
    larger than another, so such rows keep all words. Rows that share an id
    should share a text. Other columns are ignored.

    An anchor that over ``hot_documents`` documents have is split by window,
    and equal windows leave one row behind, so no shard grows with the number
    of documents that share a passage."""
    shared_folder(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = _shared_anchors(_anchor_rows(rows.where("id IS NOT NULL"), window)).checkpoint()
    hot = shared.groupBy("anchor").count().where(F.col("count") > hot_documents).select("anchor", F.lit(1).alias("hot"))
    lists = (shared.join(hot, "anchor", "left")
             .groupBy(F.col("doc").alias("id")).agg(F.collect_list(F.col("anchor") + F.coalesce("hot", F.lit(0))).alias("anchors")))
    texts = _packed(rows)
    passages = _passages(texts.join(lists, "id"), window)
    repeats = (_repeats(passages, window, index_words).groupBy(F.col("doc").alias("id"))
               .agg(F.collect_list(F.struct("lo", "hi")).alias("repeats")))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch, text_column in _unpacked(whole):
                out = []
                for text, spans in zip(text_column.to_pylist(), batch.column("repeats").to_pylist(), strict=True):
                    words = text.encode().split()
                    gone = np.zeros(len(words) + 1, np.int32)
                    for span in spans or ():
                        gone[span["lo"]] += 1
                        gone[span["hi"]] -= 1
                    kept = np.cumsum(gone[:-1]) == 0
                    left = b" ".join(w for w, k in zip(words, kept, strict=True) if k) if spans else b" ".join(words)
                    out.append((len(words), len(words) - int(kept.sum()), hashlib.sha256(left).hexdigest(), left.decode()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(x) for x in zip(*out, strict=True)]],
                                                 ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    return texts.join(repeats, "id", "left").mapInArrow(
        keep, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")
