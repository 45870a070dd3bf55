"""Token ids of a corpus as flat binary files for memory-mapped reading.

A data set is a folder of numbered parts in ascending document order. Part
``n`` has three files:

- ``n.tokens``: the ids of its documents end to end, unsigned 16-bit integers
  where the vocabulary allows, else 32-bit;
- ``n.offsets``: 64-bit offsets of its documents in that file, one more than
  documents;
- ``n.docs``: 64-bit document ids (the smallest integer stands for null).

``parts.json`` names the integer type and each part's first document and first
token in the whole data set, which are prefix sums of the parts' counts."""

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from barsmith.llm.bpe import PieceTable, default_tokenizer

_NULL_ID = np.iinfo(np.int64).min


@cache
def _library_encoder(tokenizer: bytes) -> PieceTable:
    """The tokenizers library, asked once per worker for each distinct piece:
    its ids for a text are those of the text's pieces."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    library = Tokenizer.from_buffer(tokenizer)
    library.no_truncation()
    library.no_padding()
    special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}

    def encode(pieces: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.int32) for e in library.encode_batch_fast(pieces, add_special_tokens=False)]

    return PieceTable(encode, special)


def mounted(folder: str) -> str:
    """``folder`` as a path that can be opened and memory-mapped."""
    if "://" in folder and not folder.startswith("file://"):
        raise ValueError(f"token files need a shared folder that is mounted on every machine, not {folder}")
    return folder.removeprefix("file://").removeprefix("file:")


def write_token_files(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 2, tokenizer: bytes | None = None) -> int:
    """Encode every whole text, append ``end_id`` and write the data set to
    the new folder ``folder``, which all machines must share. Returns the
    number of parts.

    Documents are range-partitioned by their integer id; equal ids stand
    together, in the order of their texts, and null ids come first. A null
    text is empty, so it has the end id alone. A part is written under a name
    of its own and then renamed, so a repeated task replaces its part whole.
    An empty table gives a data set without documents."""
    tokenizer, path = tokenizer or default_tokenizer(), mounted(folder)
    os.makedirs(path)
    size = 1 + max([*json.loads(tokenizer)["model"]["vocab"].values(), end_id])
    kind = "<u2" if size <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = _library_encoder(tokenizer), TaskContext.get()
        part, attempt = task.partitionId(), task.taskAttemptId()
        name = os.path.join(path, f"{part:06d}")
        ends, ids = [np.zeros(1, np.int64)], []
        with open(f"{name}.tokens-{attempt}", "wb") as out:
            for batch in batches:
                ids.append(batch.column("doc_id").cast(pa.int64()).fill_null(_NULL_ID).to_numpy())
                for tokens, counts in encode([t or "" for t in batch.column("text").to_pylist()]):
                    upto = np.cumsum(counts)
                    np.insert(tokens, upto, end_id).astype(kind).tofile(out)
                    ends.append(ends[-1][-1] + upto + np.arange(1, len(upto) + 1))
        for suffix, values in (("offsets", ends), ("docs", [*ids, np.zeros(0, np.int64)])):
            np.concatenate(values).astype("<i8").tofile(f"{name}.{suffix}-{attempt}")
        for suffix in ("tokens", "offsets", "docs"):
            os.replace(f"{name}.{suffix}-{attempt}", f"{name}.{suffix}")
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [sum(map(len, ids))], "tokens": [int(ends[-1][-1])]})

    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    ranged = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = sorted(ranged.mapInArrow(write, "part bigint, docs bigint, tokens bigint").collect())
    first_doc = [0, *accumulate(p.docs for p in parts)]
    first_token = [0, *accumulate(p.tokens for p in parts)]
    with open(os.path.join(path, "parts.json"), "w") as f:
        json.dump({"type": kind, "parts": [{"part": p.part, "first_doc": d, "first_token": t} for p, d, t
                                           in zip(parts, first_doc, first_token, strict=False)]}, f)
    return len(parts)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a data set, from its memory-mapped files:
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (checksum of its ids as little-endian unsigned 32-bit
    integers)."""
    path = mounted(folder)
    with open(os.path.join(path, "parts.json")) as f:
        index = json.load(f)
    kind, parts = index["type"], index["parts"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column("id").to_pylist():
                name = os.path.join(path, f"{parts[i]['part']:06d}")
                ends, docs = (np.fromfile(f"{name}.{suffix}", "<i8") for suffix in ("offsets", "docs"))
                if not len(docs):
                    continue
                tokens = np.memmap(f"{name}.tokens", kind, "r")
                checks = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(ends, ends[1:], strict=False)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, mask=docs == _NULL_ID), pa.array(ends[:-1] + parts[i]["first_token"]),
                     pa.array(np.diff(ends)), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (spark.range(0, len(parts), 1, max(1, len(parts)))
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
