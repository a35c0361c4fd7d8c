"""Suffix order by induced sorting: queues of suffixes, one per first byte, that overflow to disk."""

from __future__ import annotations

import tempfile

import numpy as np

#: Bytes that a sort keeps in its queues before they go to a temporary file of the task.
QUEUE_BYTES = 64 << 20
#: Suffixes are told apart by this many bytes; ones that agree so far stand together in any order.
DEPTH = 56


class SuffixQueues:
    """Queues of positions in ``text``, one for each first byte, read in the order they were filled."""

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        self.parts: list[list] = [[] for _ in range(256)]
        self.held, self.file = 0, None

    def push(self, positions: np.ndarray) -> None:
        """Appends each position to the queue of its first byte, in the order given."""
        first = self.text[positions]
        order = np.argsort(first, kind="stable")
        for part in np.split(positions[order], np.flatnonzero(np.diff(first[order])) + 1):
            if part.size:
                self.add(int(self.text[part[0]]), part)

    def add(self, byte: int, part: np.ndarray) -> None:
        if self.held + part.nbytes > QUEUE_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            at = self.file.seek(0, 2)
            self.file.write(part.astype(np.int64).tobytes())
            self.parts[byte].append((at, len(part)))
        else:
            self.held += part.nbytes
            self.parts[byte].append(part)

    def take(self, byte: int) -> np.ndarray:
        """All positions of a queue, which is empty afterwards."""
        found = []
        for part in self.parts[byte]:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(8 * part[1]), np.int64)
            else:
                self.held -= part.nbytes
            found.append(part)
        self.parts[byte] = []
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of ``text`` (bytes) in the order of the suffixes that start there.

    Suffixes that start a rise after a fall are sorted by their first ``DEPTH`` bytes.  All others follow
    from them: reading suffixes in order, the one a byte longer goes to the queue of its first byte.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    # A suffix rises when the next different byte is larger; the last bytes fall towards the end.
    change = np.flatnonzero(text[1:] != text[:-1])
    following = np.searchsorted(change, np.arange(n))
    rises = np.zeros(n, bool)
    inner = following < len(change)
    at = change[following[inner]]
    rises[inner] = text[at] < text[at + 1]
    turn = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    padded = np.r_[text, np.zeros(DEPTH, np.uint8)]
    views = np.lib.stride_tricks.sliding_window_view(padded, DEPTH)[turn]
    turn = turn[np.lexsort(np.ascontiguousarray(views).view(">u8").astype(np.uint64).T[::-1])] if len(turn) else turn
    seeds = SuffixQueues(text)
    seeds.push(turn)

    def induce(queues: SuffixQueues, ready: np.ndarray, byte: int, rising: bool) -> np.ndarray:
        """Queues what stands before ``ready``; returns those that belong to the queue being read."""
        before = ready[ready > 0] - 1
        before = before[rises[before] == rising]
        own = text[before] == byte
        queues.push(before[~own])
        return before[own]

    falling, rising = SuffixQueues(text), SuffixQueues(text)
    falling.add(int(text[-1]), np.array([n - 1]))
    falls: list[np.ndarray] = []
    for byte in range(256):
        ready, done = falling.take(byte), []
        while ready.size:
            done.append(ready)
            ready = induce(falling, ready, byte, False)
        falls.append(np.concatenate(done) if done else ready)
        induce(falling, seeds.take(byte), byte, False)
    order: list[np.ndarray] = []
    for byte in range(255, -1, -1):
        ready, done = rising.take(byte), []
        while ready.size:
            done.append(ready)
            ready = induce(rising, ready, byte, True)
        order += [np.concatenate(done)[::-1]] if done else []
        order.append(falls[byte])
        induce(rising, falls[byte][::-1], byte, True)
    return np.concatenate(order[::-1])
