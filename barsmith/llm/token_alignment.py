"""Tokens of two tokenizers aligned by the bytes that they cover.

Texts are encoded in parts. A part turns its links (pairs of tokens that share
bytes) into runs: for each range of B ids, the distinct pairs sorted by B id,
then A id, with their number of links, compressed. All runs of a range meet in
one task, which merges them through a heap, so a pair's links of the whole
corpus pass by together, B id after B id. Once a B id is complete, its best
count is known, and the counts go back to the runs that hold its pairs. The
links themselves never move."""

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm import scan
from barsmith.llm.bpe import PieceTable, byte_letters
from barsmith.sources.tables import work_folder


@cache
def _byte_level(tokenizer: bytes) -> tuple[PieceTable, np.ndarray, np.ndarray]:
    """Encoder of a byte-level tokenizer file that takes the strings of special
    tokens as text, with the bytes of all tokens end to end and their offsets."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    library = Tokenizer.from_buffer(tokenizer)
    library.no_truncation()
    library.no_padding()
    library.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    tokens = [b""] * (1 + max(library.get_vocab().values()))
    for token, i in library.get_vocab().items():
        tokens[i] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()

    def encode(pieces: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in library.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceTable(encode, {}), *_joined(tokens)


@cache
def _sentence_piece(model: bytes) -> tuple[PieceTable, np.ndarray, np.ndarray]:
    """The same for a SentencePiece model that puts a blank before a text."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(words: list[str]) -> list[np.ndarray]:
        # The library puts a blank before a text, but not before an empty one.
        return [np.array(ids or [library.piece_to_id("▁")], np.int32) for ids in library.encode([w[1:] for w in words], num_threads=1)]

    # No token goes from a word into the blank after it, so words can be encoded one by one.
    apart = not any(re.search("[^▁]▁", p) for p in pieces)
    return PieceTable(encode, {}, cut=_blank_starts if apart else _whole_texts), *_joined(tokens)


def _joined(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(tokens), np.uint8), np.concatenate([[0], np.cumsum([*map(len, tokens)])])


def _blank_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    starts = first.copy()
    starts[1:] |= (chars[1:] == 32) & (chars[:-1] != 32)
    return starts


def _whole_texts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    return first.copy()


def _take(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all spans, end to end."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class _Side:
    """Tokens of one tokenizer over texts that lie end to end."""

    def __init__(self, encoder: tuple, texts: list[str], data: np.ndarray, offsets: np.ndarray):
        table, bytes_, at = encoder
        runs = [*table(texts)]
        self.ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in runs)])
        self.counts = np.concatenate([np.zeros(0, np.int64), *(counts for _, counts in runs)])
        self._sizes = np.diff(at)
        sizes, upto = self._sizes[self.ids], np.concatenate([[0], np.cumsum(self.counts)])
        size = np.diff(np.concatenate([[0], np.cumsum(sizes)])[upto])
        self.whole = size == np.diff(offsets)
        # Compare the bytes of texts whose length is right.
        fit = np.repeat(self.whole, self.counts)
        told, real = bytes_[_take(at[:-1][self.ids[fit]], sizes[fit])], data[_take(offsets[:-1][self.whole], size[self.whole])]
        if not np.array_equal(told, real):
            wrong = np.concatenate([[0], np.cumsum(told != real)])
            edge = np.concatenate([[0], np.cumsum(size[self.whole])])
            self.whole[np.flatnonzero(self.whole)] = wrong[edge[1:]] == wrong[edge[:-1]]

    def keep(self, texts: np.ndarray) -> None:
        """Drop the tokens of other texts, and mark where tokens end."""
        self.ids = self.ids[np.repeat(texts, self.counts)]
        self.counts = np.where(texts, self.counts, 0)
        ends = np.cumsum(self._sizes[self.ids])
        self.ends = np.zeros(1 + (ends[-1] if len(ends) else 0), bool)
        self.ends[ends] = True
        self.before = np.cumsum(self.ends) - self.ends  # tokens that end before each byte


class Alignment:
    """Texts, each with a blank in front, as tokens of both sides. A text that
    one side doesn't give back byte by byte has no tokens."""

    def __init__(self, texts: Sequence[str], a_encoder: tuple, b_encoder: tuple):
        spaced = [" " + t if t else "" for t in texts]
        data, offsets = scan.utf8(pa.array(spaced, pa.large_string()))
        self.a, self.b = a, b = [_Side(e, spaced, data, offsets) for e in (a_encoder, b_encoder)]
        both = a.whole & b.whole
        a.keep(both)
        b.keep(both)
        # The stretch up to each token end belongs to one token of either side: a link.
        edges = np.flatnonzero(a.ends | b.ends)
        self.pairs = b.ids[b.before[edges]].astype(np.int64) << 32 | a.ids[a.before[edges]]
        self.n_links = self._per_text(a.before[edges])
        common = np.flatnonzero(a.ends & b.ends)
        self._stops = [side.before[common] + 1 for side in (a, b)]  # one past the last token of each group
        self.n_groups = self._per_text(self._stops[0] - 1)

    def _per_text(self, a_token: np.ndarray) -> np.ndarray:
        """Number of entries of each text, given their A tokens in order."""
        return np.diff(np.searchsorted(a_token, np.concatenate([[0], np.cumsum(self.a.counts)])))

    def group_texts(self) -> Iterator[bytes]:
        """The groups of each text as ``a1,a2|b1;a3|b2``."""
        (a_stop, b_stop), a, b = self._stops, self.a, self.b
        # A group's A tokens come first, then its B tokens.
        a_size, b_size = np.diff(a_stop, prepend=0), np.diff(b_stop, prepend=0)
        ids = np.zeros(len(a.ids) + len(b.ids), np.int64)
        ids[np.arange(len(a.ids)) + np.repeat(b_stop - b_size, a_size)] = a.ids
        ids[np.arange(len(b.ids)) + np.repeat(a_stop, b_size)] = b.ids
        names, at = _numbers(1 << int(ids.max(initial=1)).bit_length())
        size = np.diff(at)[ids]
        told, ends = names[_take(at[:-1][ids], size)], np.cumsum(size)
        told[ends[a_stop + b_stop - b_size - 1] - 1] = ord("|")
        told[ends[a_stop + b_stop - 1] - 1] = ord(";")
        upto = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(a.counts + b.counts)])].tolist()
        return (told[lo:max(lo, hi - 1)].tobytes() for lo, hi in zip(upto, upto[1:], strict=False))


@cache
def _numbers(stop: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers below ``stop`` in decimal, each with a comma behind it."""
    return _joined([b"%d," % i for i in range(stop)])


def _packed(*columns: np.ndarray) -> bytes:
    """Columns of 64-bit integers, each as differences, compressed."""
    return pa.compress(b"".join(np.diff(c, prepend=0).tobytes() for c in columns), "zstd", asbytes=True)


_PARTS = ("part bigint, span int, size int, run binary, docs array<bigint>, n_a array<int>, n_b array<int>, n_groups array<int>, "
          "n_links array<int>, groups_sha256 array<string>, links binary")


def _write_parts(docs: DataFrame, folder: str, a_tokenizer: bytes, b_model: bytes, spans: int, part_chars: int) -> None:
    """Encode all texts. Each part gives one row with its documents and their
    links (``span`` -1), and one run for each range of B ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _byte_level(a_tokenizer), _sentence_piece(b_model)
        number, done, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for lo, hi in scan.chunks(batch.column("text")):
                texts = [t or "" for t in batch.column("text")[lo:hi].to_pylist()]
                done.append(aligned(batch.column("doc_id")[lo:hi].to_pylist(), texts, encoders))
                size += sum(map(len, texts))
                if size >= part_chars:
                    yield told(number, done)
                    number, done, size = number + 1, [], 0
        if done:
            yield told(number, done)

    def aligned(ids: list, texts: list[str], encoders: tuple) -> dict:
        found = Alignment(texts, *encoders)
        pairs, which, counts = np.unique(found.pairs, return_inverse=True, return_counts=True)
        return {"docs": ids, "n_a": found.a.counts, "n_b": found.b.counts, "n_groups": found.n_groups, "n_links": found.n_links,
                "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in found.group_texts()],
                "pairs": pairs, "which": which.astype(np.int32), "counts": counts}

    def told(part: int, done: list[dict]) -> pa.RecordBatch:
        docs = {"part": part, "span": -1, **{name: [x for d in done for x in d[name]] for name in
                                             ("docs", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}}
        pairs, where = np.unique(np.concatenate([d["pairs"] for d in done]), return_inverse=True)
        counts = np.bincount(where, np.concatenate([d["counts"] for d in done]), len(pairs)).astype(np.int64)
        # The range of a pair is its B id modulo their number, which deals frequent ids out evenly.
        span = (pairs >> 32) % spans
        order = np.argsort(span, kind="stable")
        place, first = np.argsort(order)[where], np.cumsum([0, *(len(d["pairs"]) for d in done)])
        links = np.concatenate([place[lo + d["which"]] for lo, d in zip(first.tolist(), done, strict=False)])
        rows = [docs | {"size": len(links), "links": pa.compress(links.astype("<i4").tobytes(), "zstd", asbytes=True)}]
        for s in np.unique(span).tolist():
            mine = span == s
            rows.append({"part": part, "span": s, "size": int(mine.sum()), "run": _packed(pairs[mine], counts[mine])})
        return pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    columns = [c.split(" ") for c in _PARTS.split(", ")]
    schema = pa.schema([(n, pa.list_(kinds[k[6:-1]]) if k.startswith("array") else kinds[k]) for n, k in columns])
    docs.mapInArrow(run, _PARTS).write.parquet(folder)


def count_pairs(runs: Sequence[Iterator[tuple[int, int]]]) -> Iterator[tuple[int, int, int]]:
    """Merge runs of (pair, links), each sorted by pair, where a pair is its B id
    times 2**32 plus its A id. Gives (run number, links of the pair in all runs,
    whether no pair of the B id has more) for each entry, in merged order."""
    def entries(number: int, run: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int, int]]:
        return ((pair, links, number) for pair, links in run)

    merged = heapq.merge(*(entries(i, r) for i, r in enumerate(runs)))
    for _, same_b in groupby(merged, lambda e: e[0] >> 32):
        waiting, best = [], 0
        for _, same in groupby(same_b, itemgetter(0)):
            held = [(links, number) for _, links, number in same]
            total = sum(links for links, _ in held)
            best = max(best, total)
            waiting.append((total, [number for _, number in held]))
        for total, numbers in waiting:
            for number in numbers:
                yield number, total, total == best


def _count(runs: DataFrame) -> DataFrame:
    """Counts and best marks of the pairs of every run, in the run's order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for span, held in groupby(rows, itemgetter(1)):
            parts, sizes, packed = zip(*((part, size, data) for part, _, size, data in held), strict=True)
            totals = [array("q") for _ in parts]
            for number, total, best in count_pairs([_pairs(d, n) for d, n in zip(packed, sizes, strict=True)]):
                totals[number].append(total << 1 | best)
            yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int64()), "span": pa.array([span] * len(parts), pa.int32()),
                                              "told": pa.array([t.tobytes() for t in totals], pa.binary())})

    return (runs.repartition("span").sortWithinPartitions("span", "part")
            .mapInArrow(run, "part bigint, span int, told binary"))


def _pairs(packed: bytes, size: int) -> Iterator[tuple[int, int]]:
    """Entries of a run, unpacked when the merge first asks for them."""
    steps = np.frombuffer(pa.decompress(packed, 16 * size, "zstd", asbytes=True), np.int64)
    pairs, counts = np.cumsum(steps.reshape(2, size), axis=1)
    yield from zip(pairs.tolist(), counts.tolist(), strict=True)


def align_tokens(docs: DataFrame, a_tokenizer: bytes | None = None, b_model: bytes | None = None, id_col: str = "doc_id",
                 text_col: str = "text", spans: int = 64, part_chars: int = 1 << 22) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``; ``n_a`` and ``n_b`` tokens of the
    two tokenizers; ``n_groups``, stretches that both cut at their ends;
    ``n_links``, pairs of tokens that share bytes; ``n_best``, links whose pair
    of ids no other pair of the same B id beats in the corpus; ``count_sum``,
    links of the corpus summed over the document's links by their pair; and
    ``groups_sha256``, digest of the groups' ids (``a1,a2|b1;a3|b2``).

    A blank comes before each text. Null and empty texts, and texts that a
    tokenizer doesn't give back byte by byte, have no tokens: zeros and an empty
    digest. Repeated rows and ids count each time. Other columns are ignored.

    ``a_tokenizer`` is the content of a byte-level tokenizer file and ``b_model``
    that of a SentencePiece model, by default ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR. A task holds one part of
    about ``part_chars`` characters (or one longer text), or the packed runs of one of
    ``spans`` ranges of B ids: raise that number for corpora of very many parts."""
    spark, folder = docs.sparkSession, os.environ.get("TOKENIZER_DIR", "")
    files = []
    for given, name in ((a_tokenizer, "byte_bpe_50k.json"), (b_model, "piece_bpe_32k.model")):
        if given is None:
            with open(os.path.join(folder, name), "rb") as f:
                given = f.read()
        files.append(given)
    path = work_folder(spark, "token_alignment")
    rows = docs.select(docs[id_col].cast("bigint").alias("doc_id"), docs[text_col].alias("text"))
    _write_parts(rows, path, *files, spans, part_chars)
    parts = spark.read.parquet(path)
    told = (_count(parts.where("span >= 0").select("part", "span", "size", "run"))
            .groupBy("part").agg(F.collect_list(F.struct("span", "told")).alias("told")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield of_part(batch.slice(i, 1).to_pylist()[0])

    def of_part(row: dict) -> pa.RecordBatch:
        # Range by range, the counts have the order of the part's pairs.
        answers = sorted(row["told"] or (), key=itemgetter("span"))
        totals = np.frombuffer(b"".join(a["told"] for a in answers), np.int64)
        link = totals[np.frombuffer(pa.decompress(row["links"], 4 * row["size"], "zstd", asbytes=True), "<i4")]
        upto = np.concatenate([[0], np.cumsum(row["n_links"])])
        sums, best = (np.concatenate([[0], np.cumsum(x)])[upto] for x in (link >> 1, link & 1))
        return pa.RecordBatch.from_arrays(
            [pa.array(row["docs"], pa.int64()), *(pa.array(row[n], pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")),
             pa.array(np.diff(best)), pa.array(np.diff(sums)), pa.array(row["groups_sha256"], pa.string())],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return parts.where("span < 0").join(told, "part", "left").mapInArrow(
        run, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
             "groups_sha256 string")
