"""Pack token sequences: best fit in each partition, then up a merge tree.

Documents are first spread over the partitions and ordered there by a hash.
Each task tokenizes its documents, cuts those longer than a sequence and packs
the pieces by best fit, largest first. Full and nearly full sequences are
final. Underfull ones go up a tree: the leftovers of a few tasks meet and are
packed again, each underfull sequence as one item, until one group is left.

A task passes on at most ``fan_in`` underfull sequences of each fill. Between
tasks that loses nothing: after best fit a task holds at most one sequence that
is half empty or more, so a merge of ``fan_in`` tasks can use no more than that
many of any fill. It also bounds every merge, however many documents there are.
Between the windows of a task, which pack single pieces anew, it can cost
sequences: pieces that only a later window could complete are left alone. The
hash order keeps that small (0.5% for equal numbers of 600 and 400 tokens), as
every window is a fair mix of all lengths, however the input is ordered.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.tokens import END_OF_TEXT, byte_bpe_encoder, tokenizer_folder
from yardline.sources.tables import read_table
from yardline.workspace import materialize

PIECE = pa.struct(
    {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
     "ids_crc32": pa.int64(), "ids": pa.list_(pa.int32()), "offset": pa.int64()}
)
SEQUENCE_SCHEMA = (
    "packer int, filled int, done boolean, pieces array<struct<doc_id:bigint,piece:int,start:bigint,"
    "length:bigint,ids_crc32:bigint,ids:array<int>,offset:bigint>>"
)


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of item indexes: largest item first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has exactly r tokens of room
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[at].append(item)
        else:
            room, at = capacity, len(bins)
            bins.append([item])
        by_room[room - size].append(at)
        rooms |= 1 << (room - size)
    return bins


def _pack(items: pa.ListArray, capacity: int, nearly_full: int, keep_per_fill: int, packer: int) -> pa.RecordBatch:
    """Pack items, each a list of pieces; mark the sequences that are final."""
    starts = items.offsets.to_numpy()
    pieces = items.values
    lengths = pieces.field("length").to_numpy()
    until = np.concatenate([[0], np.cumsum(lengths)])
    bins = best_fit(until[starts[1:]] - until[starts[:-1]], capacity)
    order = [np.concatenate([np.arange(starts[i], starts[i + 1]) for i in b]) for b in bins]
    ends = np.cumsum([0, *map(len, order)])
    moved = pieces.take(pa.array(np.concatenate(order)))
    until = np.concatenate([[0], np.cumsum(lengths[np.concatenate(order)])])
    filled = until[ends[1:]] - until[ends[:-1]]
    offsets = until[:-1] - np.repeat(until[ends[:-1]], np.diff(ends))
    fields = [moved.field(f.name) for f in PIECE if f.name != "offset"]
    placed = pa.StructArray.from_arrays([*fields, pa.array(offsets, pa.int64())], fields=list(PIECE))
    passed: Counter[int] = Counter()
    done = []
    for fill in filled.tolist():
        final = fill >= nearly_full or passed[fill] >= keep_per_fill
        passed[fill] += not final
        done.append(final)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(bins), packer), pa.int32()), pa.array(filled, pa.int32()), pa.array(done),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), placed)],
        ["packer", "filled", "done", "pieces"],
    )


def _single(pieces: pa.StructArray) -> pa.ListArray:
    """Every piece as an item of its own."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(pieces) + 1), pa.int32()), pieces)


def _cut(doc_id: int | None, ids: np.ndarray, capacity: int, keep_ids: bool) -> Iterator[dict]:
    """A document's pieces: the first holds the remainder, all others are full sequences."""
    start, end = 0, len(ids) % capacity or capacity
    piece = 0
    while start < len(ids):
        part = ids[start:end]
        yield {"doc_id": doc_id, "piece": piece, "start": start, "length": len(part),
               "ids_crc32": zlib.crc32(part.tobytes()), "ids": part.astype(np.int32) if keep_ids else None, "offset": 0}
        start, end, piece = end, end + capacity, piece + 1


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str,
    capacity: int = 1024,
    nearly_full: float = 0.99,
    fan_in: int = 8,
    keep_ids: bool = False,
    window_tokens: int = 1_000_000,
    spread: bool = True,
) -> DataFrame:
    """(sequence_id, filled, pieces) for all rows of ``docs`` (doc_id, text, ...).

    Each piece carries its document, number, start among the document's ids,
    length, CRC-32 of its ids as little-endian 32-bit integers, offset in the
    sequence and, with ``keep_ids``, the ids themselves. A null text is an
    empty one: a document of the end-of-text id alone. Null and repeated
    doc_ids are packed like others; other columns are ignored; no documents
    give no sequences. A task packs about ``window_tokens`` tokens at a time
    and packs the pieces of underfull sequences anew in its next window.
    ``spread`` moves every text once; documents that are shuffled already can
    do without.
    """
    almost = int(capacity * nearly_full)

    def tokenize_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe_encoder(tokenizer_dir)
        waiting: list[dict] = []
        left: pa.ListArray | None = None
        tokens, packer = 0, 0

        def flush(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting, left, tokens
            items = _single(pa.array(waiting, PIECE))
            if left is not None and len(left):
                items = pa.concat_arrays([left, items])
            waiting, left, tokens = [], None, 0
            if len(items):
                packed = _pack(items, capacity, almost, fan_in, packer)
                if not last:
                    left = _single(packed.filter(pa.compute.invert(packed["done"]))["pieces"].flatten())
                    packed = packed.filter(packed["done"])
                for at in range(0, packed.num_rows, 500):
                    yield packed.slice(at, 500)

        for batch in batches:
            for i in range(batch.num_rows):
                doc_id, text, task = (column[i].as_py() for column in batch.columns)
                ids = np.array([*encode(text or ""), END_OF_TEXT], dtype="<u4")
                waiting.extend(_cut(doc_id, ids, capacity, keep_ids))
                tokens, packer = tokens + len(ids), task
                if tokens >= window_tokens:
                    yield from flush(last=False)
        yield from flush(last=True)

    def merge(table: pa.Table) -> pa.Table:
        items = table["pieces"].combine_chunks()
        group = table["packer"][0].as_py() // fan_in
        return pa.Table.from_batches([_pack(items, capacity, almost, fan_in, group)])

    texts = docs.select("doc_id", "text")
    if spread:
        place = F.xxhash64("doc_id", "text")
        texts = texts.repartition(place).sortWithinPartitions(place)
    level = materialize(
        texts.select("doc_id", "text", F.spark_partition_id()).mapInArrow(tokenize_and_pack, SEQUENCE_SCHEMA), "packed"
    )
    finished = []
    tasks = (level.agg(F.max("packer")).first()[0] or 0) + 1
    while tasks > 1:
        finished.append(level.where("done"))
        tree_node = F.floor(F.col("packer") / fan_in)
        level = materialize(level.where("not done").groupBy(tree_node).applyInArrow(merge, SEQUENCE_SCHEMA), "packed")
        tasks = -(-tasks // fan_in)
    for part in finished:
        level = level.unionAll(part)
    return level.select(F.monotonically_increasing_id().alias("sequence_id"), "filled", "pieces")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    packed = pack_documents(read_table(spark, folder, "documents"), tokenizer_folder())
    return packed.select("sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
