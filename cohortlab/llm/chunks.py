"""Work on texts chunk by chunk, so that what recurs in them is worked on once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import pyarrow as pa
import pyarrow.compute as pc

Entry = TypeVar("Entry")
#: Bytes of text that are split at a time; a longer text is a slice of its own.
SLICE_BYTES = 3_000_000
#: Characters of chunks that a worker remembers before it forgets those that the next texts do not use.
REMEMBERED_CHARACTERS = 3_000_000


class ChunkTable(Generic[Entry]):
    """Splits texts at ``border`` and looks each distinct chunk's entry up, working out new ones together.

    The table lives as long as its worker and holds a bounded number of characters besides those of the texts
    at hand, however large the vocabulary grows.
    """

    def __init__(self, border: str, work_out: Callable[[list[str]], Iterable[Entry]], remembered: int = REMEMBERED_CHARACTERS):
        self._border, self._work_out, self._remembered = re.compile(border), work_out, remembered
        self._known: dict[str, Entry] = {}
        self._characters = 0

    def entries(self, texts: list[str]) -> Iterator[list[Entry]]:
        """The entries of each text's chunks, in order."""
        split = [self._border.split(text) for text in texts]
        distinct = set().union(*split)
        if self._characters > self._remembered:
            self._known = {chunk: self._known[chunk] for chunk in distinct if chunk in self._known}
            self._characters = sum(map(len, self._known))
        known = self._known
        new = [chunk for chunk in distinct if chunk not in known]
        known.update(zip(new, self._work_out(new)))
        self._characters += sum(map(len, new))
        for chunks in split:
            yield [known[chunk] for chunk in chunks]


def text_slices(batch: pa.RecordBatch, text: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about ``slice_bytes``."""
    start, held = 0, 0
    for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()):
        if held and held + size > slice_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)
