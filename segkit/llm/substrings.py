"""Removal of word passages that also occur in an earlier document.

A window is a run of consecutive words of one text.  A word goes when some
window that covers it also starts in a document with a smaller id.

1. Every task sketches its windows in a count-min sketch of two rows.  The
   sketches are merged block by block; a cell that holds two windows or more
   marks its windows as possibly repeated.  Collisions only add candidates.
2. A second pass groups the possibly repeated windows exactly, by an 80-bit
   hash of their words.  Each task first settles what it can see alone, so a
   window shared by a third of all documents leaves a task once.

The merged sketch has a fixed size (two rows of 2**29 bits), whatever the input.
Beyond some billions of windows ever more of them count as candidates: the
second pass then groups more rows, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from segkit.llm.words import Words, mix, text_chunks, windows

ROW_BITS = 29
BLOCK_BITS = 20
#: Windows, and possibly repeated windows, that a task holds at once.
FLUSH_WINDOWS = 1 << 22
FLUSH_CANDIDATES = 1 << 19
#: The half of a span that holds its place.
PLACE = (1 << 32) - 1


def _pack(sorted_cells: np.ndarray) -> bytes:
    gaps = np.diff(sorted_cells, prepend=np.uint32(0)).astype("<u4")
    return zstandard.compress(np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def _cells(hashes: np.ndarray, row: int) -> np.ndarray:
    return ((hashes >> np.uint64(row * ROW_BITS)) & np.uint64((1 << ROW_BITS) - 1)).astype(np.uint32)


def _sketch_rows(held: list[list[np.ndarray]]) -> pa.RecordBatch:
    """Sketch the windows whose cells ``held`` lists for each row; empties the lists."""
    block, seen, again = [], [], []
    for row in range(2):
        cells = np.concatenate(held[row])
        held[row].clear()
        cells.sort()
        first = np.append(True, cells[1:] != cells[:-1])
        once, more = cells[first], np.unique(cells[~first])
        edges = np.arange(0, (1 << ROW_BITS - BLOCK_BITS) + 1, dtype=np.int64) << BLOCK_BITS
        a, b = np.searchsorted(once, edges), np.searchsorted(more, edges)
        for i in np.flatnonzero(a[1:] > a[:-1]):
            low = np.uint32(edges[i])
            block.append((row << ROW_BITS - BLOCK_BITS) + i)
            seen.append(_pack(once[a[i]:a[i + 1]] - low))
            again.append(_pack(more[b[i]:b[i + 1]] - low) if b[i + 1] > b[i] else None)
    return pa.RecordBatch.from_arrays([pa.array(block, pa.int32()), pa.array(seen, pa.binary()),
                                       pa.array(again, pa.binary())], ["block", "seen", "again"])


def _sketcher(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [[], []], 0
        for batch in batches:
            for words in text_chunks(batch.column(0)):
                hashes = windows(words, size)[0]
                for row in range(2):
                    held[row].append(_cells(hashes, row))
                n += len(hashes)
                if n >= FLUSH_WINDOWS:
                    yield _sketch_rows(held)
                    n = 0
        if n:
            yield _sketch_rows(held)
    return sketch


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sketches of each block; the rows arrive sorted by block."""
    def done():
        bits = zstandard.compress(np.packbits(twice, bitorder="little").tobytes(), 1)
        return pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([bits], pa.binary())],
                                          ["block", "repeated"])

    at = None
    for batch in batches:
        for block, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
            if block != at:
                if at is not None:
                    yield done()
                at, once, twice = block, np.zeros(1 << BLOCK_BITS, bool), np.zeros(1 << BLOCK_BITS, bool)
            cells = _unpack(seen)
            twice[cells[once[cells]]] = True
            once[cells] = True
            if again:
                twice[_unpack(again)] = True
    if at is not None:
        yield done()


def _open_sketch(blocks: dict[int, bytes]) -> np.ndarray:
    bits = np.zeros((2, 1 << ROW_BITS - 3), np.uint8)
    flat = bits.reshape(-1, 1 << BLOCK_BITS - 3)
    for block, packed in blocks.items():
        flat[block] = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return bits


def _maybe_repeated(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = np.arange(len(hashes))
    for row in range(2):
        cells = _cells(hashes[at], row)
        at = at[(bits[row][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1]
    return at


def _claims(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Settle candidate windows inside one task.

    Only the smallest document of each window stays open for the other tasks
    (with its key); any later document's window is settled here.  Settled windows
    in a row become one record.  ``span`` holds the number of settled windows, 0 for
    an open one, in its upper half and the place of the first window below.  What
    differs from row to row stands together, so that a shuffle compresses the rest.
    """
    key, check, doc, text, at = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((doc, check, key))
    k, c, d = key[order], check[order], doc[order]
    new = np.append(True, (k[1:] != k[:-1]) | (c[1:] != c[:-1]))
    smallest = d[np.flatnonzero(new)][np.cumsum(new) - 1]
    open_ = np.sort(order[d == smallest])  # document by document: what a shuffle writes then compresses well
    late = np.sort(order[d > smallest])
    run = np.append(True, (np.diff(late) != 1) | (np.diff(at[late]) != 1) | (np.diff(doc[late]) != 0)
                    | (np.diff(text[late]) != 0)) if len(late) else np.zeros(0, bool)
    head = np.flatnonzero(run)
    count = np.diff(np.append(head, len(late)))
    rows = np.concatenate([open_, late[head]])
    span = np.concatenate([np.zeros(len(open_), np.int64), count]) << 32 | at[rows]
    key[late] = mix(doc[late].view(np.uint64))  # nothing left to compare: deal these out by document
    return pa.RecordBatch.from_arrays(
        [pa.array(doc[rows]), pa.array(text[rows]), pa.array(check[rows].view(np.int64)),
         pa.array(key[rows].view(np.int64)), pa.array(span)], ["doc", "text_hash", "check", "key", "span"])


def _candidates(size: int, sketch):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held, n = _open_sketch(sketch.value), [], 0
        for batch in batches:
            ids, marks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            for words in text_chunks(batch.column(0)):
                hashes, at = windows(words, size)
                kept = _maybe_repeated(bits, hashes)
                if not len(kept):
                    continue
                at = at[kept]
                row = np.searchsorted(words.first, at, "right") - 1
                check = _second_hash(words, at, size)
                held.append((hashes[kept], check, ids[words.rows][row], marks[words.rows][row],
                             at - words.first[row]))
                n += len(kept)
                if n >= FLUSH_CANDIDATES:
                    yield _claims(held)
                    held, n = [], 0
        if n:
            yield _claims(held)
    return find


def _second_hash(words: Words, at: np.ndarray, size: int) -> np.ndarray:
    """A further 16 bits, the upper ones of each number, for the windows that start at the given words."""
    total = np.zeros(len(at), np.uint64)
    for j in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + (words.hashes[at + j] >> np.uint64(7))
    return total & np.uint64(0xFFFF << 48)


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            for words in text_chunks(batch.column(1)):
                n = len(words.hashes)
                delta = np.zeros(n + 1, np.int64)
                mine = spans.slice(words.rows.start, words.rows.stop - words.rows.start)
                flat = mine.flatten().to_numpy(zero_copy_only=False)
                if len(flat):
                    lengths = np.nan_to_num(mine.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
                    base = np.repeat(words.first[:-1], lengths)
                    start = base + (flat & PLACE)
                    np.add.at(delta, start, 1)
                    np.add.at(delta, start + (flat >> 32) + size - 1, -1)
                keep = np.cumsum(delta[:-1]) == 0
                kept_before = np.concatenate([[0], np.cumsum(keep)])[words.first]
                start, end = words.start[keep], words.end[keep]
                stop = np.cumsum(end - start + 1)  # each kept word and one space
                source = np.arange(stop[-1] if len(stop) else 0) + np.repeat(end + 1 - stop, end - start + 1)
                out = np.append(words.data, np.uint8(32))[source]
                out[stop - 1] = 32
                edges = np.concatenate([[0], stop])[kept_before]
                joined = out.tobytes()
                texts = [joined[a:max(a, b - 1)] for a, b in zip(edges[:-1], edges[1:])]
                count = np.diff(words.first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.rows.start, len(texts)), pa.array(count.astype(np.int64)),
                     pa.array((count - np.diff(kept_before)).astype(np.int64)),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"])
    return cut


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """Remove every word covered by a window that also starts in a document with a smaller id.

    ``docs`` needs ``doc_id`` (an integer) and ``text``; other columns are not
    read.  Returns one row per input row: doc_id, n_words, n_removed and
    kept_text (the words left, joined by one space).  Windows are judged on the
    input, not on what is left.  A null or empty text, and one shorter than a
    window, loses nothing.  A row without a doc_id keeps all its words and takes
    nothing from others.  Rows that share a doc_id do not remove each other's words.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc"),
                       F.xxhash64("text").alias("text_hash"))
    known = rows.where("doc is not null and text is not null")
    merged = (known.select("text").mapInArrow(_sketcher(size), "block int, seen binary, again binary")
              .repartition("block").sortWithinPartitions("block")
              .mapInArrow(_merge_blocks, "block int, repeated binary"))
    sketch = spark.sparkContext.broadcast({r.block: bytes(r.repeated) for r in merged.toLocalIterator()})
    found = known.mapInArrow(_candidates(size, sketch), "doc long, text_hash long, check long, key long, span long")
    count = F.shiftright("span", 32)
    smallest = F.min(F.when(count == 0, F.col("doc"))).over(Window.partitionBy("key", "check"))
    late = (found.withColumn("smallest", smallest).where((count > 0) | (F.col("doc") > F.col("smallest")))
            .select("doc", "text_hash", F.when(count == 0, F.col("span") + (1 << 32)).otherwise(F.col("span")).alias("span"))
            .groupBy("doc", "text_hash").agg(F.collect_set("span").alias("spans")))
    return (rows.join(late, ["doc", "text_hash"], "left").select("doc", "text", "spans")
            .mapInArrow(_cut(size), "doc_id long, n_words long, n_removed long, kept_text string"))
