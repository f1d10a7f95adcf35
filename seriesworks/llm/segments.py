"""Text cut into segments that can be encoded one by one, so that a tokenizer works once on each distinct one.

A segment starts at a space that follows something other than white space. Byte-level vocabularies and sentence-piece
vocabularies join a space with what comes after it, never with what comes before, so no token crosses such a border.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

SEGMENT = re.compile(r"(?:^| )\s*\S*(?:[^\S ]\s*\S*)*")
BORDER = re.compile(r"(?<=\S) ")
# Characters of a text that are cut at a time, which bounds the memory for very long texts.
STRETCH = 1 << 21
# Segments remembered by a process (about 150 bytes each) before it starts afresh.
REMEMBERED = 400_000


def segments(text: str) -> Iterator[list[str]]:
    """The segments of ``text`` in order, in lists of bounded length. Joined, they are the text."""
    start = 0
    while len(text) - start > STRETCH:
        border = BORDER.search(text, start + STRETCH)
        if border is None:
            break
        yield SEGMENT.findall(text[start:border.start()])
        start = border.start()
    yield SEGMENT.findall(text[start:] if start else text)


class SegmentTable(dict):
    """What a function says of each distinct segment, remembered for later texts of the same process."""

    def __init__(self, describe, limit: int = REMEMBERED):
        super().__init__()
        self.describe, self.limit = describe, limit

    def look_up(self, text: str) -> Iterator:
        """What is known of each segment of ``text``, in order."""
        for cut in segments(text):
            new = [s for s in set(cut) if s not in self]
            if len(self) + len(new) > self.limit:
                self.clear()
                new = list(set(cut))
            if new:
                self.update(zip(new, self.describe(new)))
            yield from map(self.__getitem__, cut)
