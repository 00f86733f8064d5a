"""Search terms of whole Arrow text columns.

A term is a longest run of ASCII letters (and digits, if wanted) and of all
characters beyond ASCII.  Only A to Z are put in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def term_table(digits: bool = False) -> bytes:
    """What each byte of a text becomes: itself or its small letter inside a term, a space elsewhere."""
    table = np.full(256, ord(" "), np.uint8)
    table[128:] = np.arange(128, 256)
    small = np.arange(ord("a"), ord("z") + 1)
    table[small] = table[small - 32] = small
    if digits:
        table[48:58] = np.arange(48, 58)
    return table.tobytes()


def text_slices(batches: Iterator[pa.RecordBatch], column: int, size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text; a longer text makes a run of its own."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row = 0
        while row < len(ends):
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def terms_of(texts: pa.Array, table: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Every term of the texts, in order, and the row that it stands in; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]].tobytes()
    plain = pa.Array.from_buffers(pa.large_string(), len(texts),
                                  [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data.translate(table))])
    parts = pc.ascii_split_whitespace(plain)
    terms = parts.flatten().dictionary_encode()
    rows = pc.list_parent_indices(parts).to_numpy()
    empty = pc.index(terms.dictionary, "").as_py()  # texts that start or end between terms
    if empty >= 0:
        real = terms.indices.to_numpy() != empty
        terms, rows = terms.filter(pa.array(real)), rows[real]
    return terms, rows
