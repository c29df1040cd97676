"""A table that remembers what was computed for each word, for use inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Callable

ENTRY_BYTES = 100  # of an entry besides its word and value


class WordTable(dict):
    """The value of each word, computed when first asked for.

    Once words and values take more than ``max_bytes``, the table starts anew, so that a task's
    memory doesn't grow with the words it meets."""

    def __init__(self, compute: Callable[[str], bytes | None], max_bytes: int):
        super().__init__()
        self.compute, self.max_bytes, self.held = compute, max_bytes, 0

    def clear(self) -> None:
        super().clear()
        self.held = 0

    def __missing__(self, word: str) -> bytes | None:
        value = self.compute(word)
        size = sys.getsizeof(word) + sys.getsizeof(value) + ENTRY_BYTES
        if self.held + size > self.max_bytes:
            self.clear()
        self.held += size
        self[word] = value
        return value
