"""Words of many texts as arrays of numbers.

A word is a run of characters other than ASCII white space (the blank and the control
characters from tab to carriage return). Splitting and numbering happen in Arrow, so no
text becomes a Python string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2_000_000


def slices(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Row ranges with about ``size`` bytes of text; a single longer text comes alone and whole."""
    for batch in batches:
        ahead = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        done = 0
        while done < batch.num_rows:
            before = ahead[done - 1] if done else 0
            end = max(done + 1, int(np.searchsorted(ahead, before + size, "right")))
            yield batch.slice(done, end - done)
            done = end


def numbered_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The number of every word, the len(texts) + 1 offsets of the texts, and the distinct words.

    A null text has no words. With ``lower``, A-Z count as a-z and no other letters change.
    """
    texts = pc.fill_null(texts, "")
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    found = split.flatten().dictionary_encode()
    numbers = found.indices.to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())]).astype(np.int64)
    # White space at the edges of a text leaves empty parts there.
    empty = pc.index(found.dictionary, "").as_py()
    if empty >= 0:
        word = numbers != empty
        ends = np.concatenate([[0], np.cumsum(word)])[ends]
        numbers = numbers[word]
    return numbers, ends, found.dictionary
