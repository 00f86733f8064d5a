"""Packing of tokenised documents into sequences of a fixed length, by bin completion.

Documents are cut into pieces that fit a sequence.  What decides a packing is how
many pieces there are of each length, and that table has no more rows than a
sequence has tokens, however large the corpus.  Bin completion works on it: it
takes the longest piece left, lists the undominated ways to fill the rest of its
sequence, and tries them in turn.  Best-fit packing gives the first solution; a
branch is given up once it has wasted more than a better solution could.  Each
way of filling is repeated as often as the pieces last, so that billions of
pieces take no longer than thousands.

Spark cuts the documents, counts and numbers the pieces of each length, and looks
up the place of every piece.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from segkit.llm.terms import text_slices

Filling = tuple[tuple[int, int], ...]  # (length, pieces of it), longest first
END = 0  # the token that ends every document
FILLINGS = 8  # ways of filling a sequence that a branch tries, those of least waste first
EFFORT = 3000  # fillings tried after the best-fit solution before the search settles for the best so far
KNOWN = 300_000  # words whose tokens a Python worker remembers, about 100 MB
NUMBERED = 200_000  # pieces that one task numbers at a time, about

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@cache
def _tokenizer(path: str) -> tuple[Tokenizer, dict[str, list[int]]]:
    """The tokenizer of a file, and the words it has met; kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return Tokenizer.from_file(os.path.expandvars(path)), {}


def _word_edges(data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing their tokens: before white space that follows a word.

    A byte-level tokenizer never joins these into one token.  White space beyond
    ASCII ends in bytes that follow C2, E1, E2 or E3, so no cut is made after such characters.
    """
    space = _SPACE[data]
    cut = space.copy()
    cut[:1] = False
    cut[1:] &= ~space[:-1]
    cut[2:] &= data[:-2] != 0xC2
    cut[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3) | (data[1:-2] < 0x80)
    cut = np.append(cut, True)
    cut[rows] = True
    return np.flatnonzero(cut)


def token_ids(texts: pa.Array, tokenizer: Tokenizer, known: dict[str, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, each followed by ``END``, and where each text starts among them.

    Equal words are tokenised once.  ``known`` holds words of earlier calls and takes up new ones while there is room.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    edges = _word_edges(data, offsets)
    words = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
    names = words.dictionary.to_pylist()
    ids = [known.get(w) for w in names]
    new = [i for i, found in enumerate(ids) if found is None]
    for i, e in zip(new, tokenizer.encode_batch_fast([names[i] for i in new], add_special_tokens=False)):
        ids[i] = e.ids
        if len(known) < KNOWN and len(names[i]) < 32:
            known[names[i]] = ids[i]
    size = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), np.uint32, size.sum())
    code = words.indices.to_numpy()
    start = np.concatenate([[0], np.cumsum(size)])[code]
    stop = np.cumsum(size[code])
    all_ids = flat[np.arange(stop[-1] if len(stop) else 0) + np.repeat(start - stop + size[code], size[code])]
    first = np.append(0, stop)[np.searchsorted(edges, offsets)]
    return np.insert(all_ids, first[1:], END), first + np.arange(len(first))


def _cutter(path: str, capacity: int, keep_ids: bool):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, 1 << 23):
            ids, first = token_ids(part.column(1), *_tokenizer(path))
            size = np.diff(first)
            pieces = -(-size // capacity)
            row = np.repeat(np.arange(len(size)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            stop = size[row] - (pieces[row] - 1 - nth) * capacity  # all but the first piece are full
            start = np.maximum(stop - capacity, 0)
            a, b = first[row] + start, first[row] + stop
            crc = [zlib.crc32(ids[i:j].astype("<u4", copy=False)) for i, j in zip(a.tolist(), b.tolist())]
            out = [part.column(0).take(pa.array(row)), pa.array(nth.astype(np.int32)), pa.array(start), pa.array(stop - start),
                   pa.array(crc, pa.int64())]
            if keep_ids:  # the pieces of a part follow one another without gaps
                out.append(pa.ListArray.from_arrays(pa.array(np.append(a, len(ids)).astype(np.int32)), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(out)])
    return cut


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, keep_ids: bool = False) -> DataFrame:
    """Tokenise documents and cut them into pieces of at most ``capacity`` tokens.

    Only documents that are longer are cut; all their pieces but the first are
    full.  ``keep_ids`` adds the tokens themselves.  Variables such as
    ``$TOKENIZER_DIR`` in the path are filled in on each machine.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if keep_ids else "")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _cutter(tokenizer_path, capacity, keep_ids), schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing: each piece goes where it leaves least room.  Gives fillings and how often each is used."""
    open_: dict[int, list[tuple[Filling, int]]] = {}  # by room left
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r in open_ if r >= size), default=capacity)
            filling, times = open_[room].pop() if room in open_ else ((), left)
            if room in open_ and not open_[room]:
                del open_[room]
            each = min(room // size, left)
            used = min(times, left // each)
            open_.setdefault(room - each * size, []).append((filling + ((size, each),), used))
            if filling and times > used:
                open_.setdefault(room, []).append((filling, times - used))
            left -= each * used
    return [f for fillings in open_.values() for f in fillings]


def _undominated(chosen: tuple[int, ...], waste: int, sizes: np.ndarray, counts: np.ndarray) -> bool:
    """False if another piece could take the place of some of the chosen ones and fit at least as well.

    The other piece would leave the smaller ones for later, where they fit more easily.
    """
    held = set(chosen)
    for n in range(min(len(chosen), 3) + 1):
        for part in set(combinations(chosen, n)):
            total = sum(part)
            low = np.searchsorted(sizes, total + (n < 2))
            high = np.searchsorted(sizes, total + waste, "right")
            if any(counts[i] and int(sizes[i]) not in held for i in range(low, high)):
                return False
    return True


def fillings(room: int, sizes: np.ndarray, counts: np.ndarray, most: int = FILLINGS) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with available pieces, of least waste first.

    ``sizes`` ascends.  Up to three pieces are combined with the largest one that then
    fits; the rest of the room, if any, takes the largest pieces that fit.
    """
    sizes, counts = sizes[counts > 0], counts[counts > 0]
    found: dict[tuple[int, ...], int] = {}
    perfect: set[tuple[int, ...]] = set()

    def complete(chosen: tuple[int, ...], left: int) -> None:
        while left > 0:
            i = int(np.searchsorted(sizes, left, "right")) - 1
            while i >= 0 and counts[i] <= chosen.count(int(sizes[i])):
                i -= 1
            if i < 0:
                break
            chosen += (int(sizes[i]),)
            left -= int(sizes[i])
        chosen = tuple(sorted(chosen, reverse=True))
        found[chosen] = left
        if not left:
            perfect.add(chosen)

    complete((), room)
    fitting = sizes[:np.searchsorted(sizes, room, "right")][::-1].tolist()
    for first in fitting:
        if len(perfect) >= most:
            break
        complete((first,), room - first)
    for first, second in combinations(fitting[:64], 2):
        if len(perfect) >= most:
            break
        if first + second <= room:
            complete((first, second), room - first - second)
    good = [(waste, tuple(-s for s in f), f) for f, waste in found.items() if not waste or _undominated(f, waste, sizes, counts)]
    return [f for _, _, f in sorted(good)[:most]]


def complete_bins(counts: dict[int, int], capacity: int, effort: int = EFFORT) -> list[tuple[Filling, int]]:
    """Fill as few sequences as the search finds with ``counts[length]`` pieces of each length.

    Stops as soon as a solution is proven best, or after ``effort`` fillings.
    """
    best = best_fit(counts, capacity)
    used = sum(times for _, times in best)
    total = sum(size * n for size, n in counts.items())
    over_half = sum(n for size, n in counts.items() if 2 * size > capacity)
    bound = max(-(-total // capacity), over_half)
    if used <= bound:
        return best
    sizes = np.array(sorted(counts), np.int64)
    left = np.array([counts[int(s)] for s in sizes], np.int64)
    path: list[tuple[Filling, int]] = []
    branches: list[Iterator[tuple[int, ...]]] = []
    wasted = [0]

    def options() -> Iterator[tuple[int, ...]]:
        i = int(np.flatnonzero(left)[-1])
        largest = int(sizes[i])
        left[i] -= 1
        found = fillings(capacity - largest, sizes, left)
        left[i] += 1
        return iter([(largest,) + f for f in found])

    branches.append(options())
    while branches and effort > 0 and used > bound:
        chosen = next(branches[-1], None)
        if chosen is None:  # all ways tried: take the filling before back
            branches.pop()
            if path:
                filling, times = path.pop()
                wasted.pop()
                for size, n in filling:
                    left[np.searchsorted(sizes, size)] += n * times
            continue
        effort -= 1
        filling = tuple((s, chosen.count(s)) for s in sorted(set(chosen), reverse=True))
        times = int(min(left[np.searchsorted(sizes, s)] // n for s, n in filling))
        waste = wasted[-1] + times * (capacity - sum(chosen))
        if waste > (used - 1) * capacity - total:
            continue
        path.append((filling, times))
        wasted.append(waste)
        for size, n in filling:
            left[np.searchsorted(sizes, size)] -= n * times
        if left.any():
            branches.append(options())
            continue
        best, used = list(path), sum(t for _, t in path)
        branches.append(iter(()))
    return best


def _placer(solution: list[tuple[Filling, int]]):
    """Give the n-th piece of each length its sequence and its offset there."""
    next_, runs, sequence = {}, [], 0
    for filling, times in solution:
        offset = 0
        for size, n in filling:
            runs.append((size, next_.get(size, 0), n, sequence, offset))
            next_[size] = next_.get(size, 0) + n * times
            offset += size * n
        sequence += times
    size, first, each, sequence_, offset = np.array(sorted(runs), np.int64).reshape(-1, 5).T

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = batch["length"].to_numpy(), batch["nth"].to_numpy()
            run = np.empty(len(length), np.int64)
            for s in np.unique(length):
                mine, low, high = length == s, np.searchsorted(size, s), np.searchsorted(size, s, "right")
                run[mine] = low + np.searchsorted(first[low:high], nth[mine], "right") - 1
            turn, slot = np.divmod(nth - first[run], each[run])
            kept = batch.drop_columns(["nth"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sequence_[run] + turn), pa.array(offset[run] + slot * length)],
                                             [*kept.schema.names, "sequence_id", "offset"])
    return place


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a sequence and an offset in it, so that few sequences of ``capacity`` tokens are needed.

    ``pieces`` has a column ``length``, from 1 to ``capacity``, and others that tell its
    rows apart; it is read several times and must not change between them.  Adds
    sequence_id, from 0 without gaps, and offset.  Pieces of a sequence follow one
    another without gaps.  Pieces of one length are numbered in shares, so that a
    length that a third of all pieces have is no burden to one task.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not counts:
        return pieces.selectExpr("*", "0L as sequence_id", "0L as offset")
    shares = 1 + sum(counts.values()) // NUMBERED
    keys = [c for c in pieces.columns if c not in ("length", "ids")]
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64(*keys), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    nth = F.row_number().over(Window.partitionBy("length", "share").orderBy(*keys)) - 1
    numbered = dealt.withColumn("nth", nth).join(starts, ["length", "share"]).select(*pieces.columns, (F.col("nth") + F.col("earlier")).alias("nth"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return numbered.mapInArrow(_placer(complete_bins(counts, capacity)), schema)


def pack_documents(docs: DataFrame, path: str, tokenizer_path: str = "$TOKENIZER_DIR/byte_bpe_50k.json", capacity: int = 2048,
                   keep_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A null or
    empty text is the end token alone.  Repeated rows are packed each time.  The
    pieces are written under ``path``, so that no text is tokenised twice.
    """
    cut_documents(docs, tokenizer_path, capacity, keep_ids).write.parquet(path)
    return pack(docs.sparkSession.read.parquet(path), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves, from pieces with their ``ids``: sequence_id and ids."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return packed.groupBy("sequence_id").agg(F.flatten(parts).alias("ids"))
