"""Exact substring deduplication: bytes of strings that already stand in an earlier document go."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.suffix_order import suffix_order
from ordermart.llm.tables import read_table, stored
from ordermart.llm.word_arrays import prefix_sums, range_hashes, text_chunks

#: Length of the strings that may not repeat.
WINDOW = 50
#: Each window is filed under the least hash of the strings of this length in it.
GRAM = 16
#: Bytes that are hashed at a time within a block.
SLICE = 1 << 18
#: Text bytes for each shard of the search.
SHARD_BYTES = 4 << 20
#: With more different runs than this under one hash, their windows are filed again, each under its own hash.
HOT_RUNS = 1 << 12
NO_ID = np.iinfo(np.int64).max

BLOCKS = "ids array<long>, bounds array<long>, data binary"
FOUND = "block long, runs binary, lowest binary, compare binary, split binary"
LOWS = "block long, runs binary, sizes binary, lows binary"


@dataclass
class Runs:
    """Runs of window starts in one document that are filed under the same hash."""

    first: np.ndarray
    last: np.ndarray
    mark: np.ndarray
    text: np.ndarray  # hash of all bytes that the run's windows cover
    ids: np.ndarray

    def earliest(self) -> tuple[np.ndarray, np.ndarray]:
        """One run of each text, the one of the smallest document, and for each run its text's place."""
        order = np.lexsort((self.ids, self.text))
        new = np.r_[True, np.diff(self.text[order]) != 0][: len(order)]
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        return order[new], place

    def repeated(self, found: list[dict] | None) -> np.ndarray:
        """Whether an earlier document has each run's text, in this block or by what was found elsewhere."""
        own, place = self.earliest()
        low, texts = self.ids[own].copy(), packed(found, "runs", np.uint64)
        at = np.searchsorted(self.text[own], texts)
        low[at] = np.minimum(low[at], packed(found, "lowest", np.int64))
        return low[place] < self.ids

    def windows(self, data: np.ndarray, k: np.ndarray) -> Runs:
        """The windows of the runs ``k``, each as a run filed under its own hash."""
        size = self.last[k] + WINDOW - self.first[k]
        first, mark = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for part in np.split(np.arange(len(k)), np.flatnonzero(np.diff(np.cumsum(size) // SLICE)) + 1):
            begin, count = np.cumsum(size[part]) - size[part], size[part] - WINDOW + 1
            at = ranges(begin, count)
            sums = prefix_sums(data[ranges(self.first[k[part]], size[part])])
            first.append(ranges(self.first[k[part]], count))
            mark.append(range_hashes(sums, at, at + WINDOW))
        start, own = np.concatenate(first), np.concatenate(mark)
        return Runs(start, start, own, own, np.repeat(self.ids[k], size - WINDOW + 1))


def window_runs(data: np.ndarray, bounds: np.ndarray, ids: np.ndarray) -> Runs:
    """All windows of a block's documents, as runs."""
    parts = []
    for at in range(0, max(0, len(data) - WINDOW + 1), SLICE):
        part = data[at : at + SLICE + WINDOW - 1]
        sums = prefix_sums(part)
        place = np.arange(len(part) - GRAM + 1)
        least, width = range_hashes(sums, place, place + GRAM), 1
        while 2 * width <= WINDOW - GRAM + 1:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = WINDOW - GRAM + 1 - width
        least = np.minimum(least[: len(least) - rest], least[rest:]) if rest else least
        start = at + np.arange(len(least))
        doc = np.searchsorted(bounds, start, "right") - 1
        whole = start + WINDOW <= bounds[doc + 1]
        cut = np.r_[True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1])]
        first = np.flatnonzero(cut)
        last = np.r_[first[1:], len(least)] - 1
        first, last = first[whole[first]], last[whole[first]]
        parts.append((first + at, last + at, least[first], range_hashes(sums, first, last + WINDOW), ids[doc[first]]))
    none = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    return Runs(*(np.concatenate(x) for x in zip(none, *parts, strict=True)))


def text_blocks(docs: DataFrame) -> DataFrame:
    """(block, ids, bounds, data): documents packed into blocks of about a megabyte.  Null ids come last."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for rows, raw, bounds in text_chunks(batch.column("text")):
                own = pa.array([ids.slice(rows.start, len(rows)).to_pylist()], pa.list_(pa.int64()))
                columns = [own, pa.array([bounds], pa.list_(pa.int64())), pa.array([raw], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["ids", "bounds", "data"])

    return docs.select("doc_id", "text").mapInArrow(pack, BLOCKS).withColumn("block", F.monotonically_increasing_id())


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, as a block and what was found for it take megabytes."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def opened(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.array([NO_ID if i is None else i for i in row["ids"]], np.int64)
    return np.frombuffer(row["data"], np.uint8), np.array(row["bounds"], np.int64), ids


def by_shard(mark: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the runs by shard, each shard's bounds in it, and the shards that get any."""
    shard = (mark % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    bounds = group_bounds(shard[order])
    return order, bounds, shard[order][bounds[:-1]]


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours in ``keys`` begins, and where the last one ends."""
    return np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True][: len(keys) + 1])


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each part of ``values`` as one binary value.

    Every block sends a row to every shard, so their number grows with the square of the text: rows are
    cut from one buffer, never built one by one.
    """
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def gathered(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` one after another, taken in slices, as their positions need more room."""
    part = np.cumsum(size) // SLICE
    cuts = group_bounds(part)
    parts = [values[ranges(first[a:b], size[a:b])] for a, b in zip(cuts, cuts[1:], strict=False)]
    return np.concatenate([values[:0], *parts])


def filed_runs(blocks: DataFrame, shards: int, found: DataFrame | None = None) -> DataFrame:
    """Each block's distinct run texts with their smallest document, packed by shard.

    With ``found``, only the single windows of the runs that it says to split.
    """

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            data, bounds, ids = opened(row)
            runs = window_runs(data, bounds, ids)
            if "found" in row:
                own, _ = runs.earliest()
                runs = runs.windows(data, own[np.isin(runs.text[own], flagged(row["found"], "split"))])
            own, _ = runs.earliest()
            order, bounds, shard = by_shard(runs.mark[own], shards)
            packs = [binaries(values[own[order]], bounds) for values in (runs.mark, runs.text, runs.ids)]
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(np.full(len(shard), row["block"])), *packs], schema=FILED)

    if found is not None:
        some = found.where(F.expr("position(X'01' in split) > 0")).groupBy("block")
        blocks = blocks.join(some.agg(F.collect_list(F.struct("runs", "split")).alias("found")), "block")
    return blocks.mapInArrow(file, "shard long, block long, marks binary, runs binary, docs binary")


FILED = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("marks", pa.binary()), ("runs", pa.binary()), ("docs", pa.binary())])


def packed(rows: list[dict] | None, name: str, kind: type) -> np.ndarray:
    """One array of the values that ``name`` holds in all rows."""
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(row[name], kind) for row in rows or [])])


def flagged(rows: list[dict] | None, name: str) -> np.ndarray:
    """The run texts whose flag ``name`` is set."""
    return packed(rows, "runs", np.uint64)[packed(rows, name, bool)]


def joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def owners(table: pa.Table, column: str) -> np.ndarray:
    """The table row of each packed 8-byte value."""
    return np.repeat(np.arange(len(table)), pc.binary_length(table.column(column)).to_numpy() // 8)


def compare_runs(table: pa.Table) -> pa.Table:
    """For each block of a shard: run texts that an earlier document has too, or that need comparing.

    A text needs comparing when other texts are filed under its hash, as they may share some windows.  With
    more than ``HOT_RUNS`` of them it is to be split into its windows instead.
    """
    mark, text, doc = joined(table, "marks", np.uint64), joined(table, "runs", np.uint64), joined(table, "docs", np.int64)
    row = owners(table, "runs")
    order = np.lexsort((doc, text, mark))
    new_mark = np.r_[True, np.diff(mark[order]) != 0][: len(order)]
    new_text = new_mark | np.r_[True, np.diff(text[order]) != 0][: len(order)]
    group, of_mark = np.cumsum(new_text) - 1, np.cumsum(new_mark) - 1
    lowest = doc[order][new_text][group]
    # All windows of a later copy are repeats; only the first copy's windows may stand in other texts.
    texts = np.bincount(of_mark, new_text)[of_mark]
    mixed, hot = (texts > 1) & (lowest == doc[order]), texts > HOT_RUNS
    kept = (lowest < doc[order]) | mixed
    order, lowest, mixed, hot = order[kept], lowest[kept], mixed[kept], hot[kept]
    by_row = np.argsort(row[order], kind="stable")
    order, lowest, mixed, hot = order[by_row], lowest[by_row], mixed[by_row], hot[by_row]
    bounds = group_bounds(row[order])
    blocks = table.column("block").to_numpy()[row[order][bounds[:-1]]]
    packs = [binaries(values, bounds) for values in (text[order], lowest, mixed & ~hot, mixed & hot)]
    return pa.Table.from_arrays([pa.array(blocks), *packs], names=["block", "runs", "lowest", "compare", "split"])


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions of ranges, one range after another."""
    total = np.r_[0, np.cumsum(size)]
    return np.repeat(start - total[:-1], size) + np.arange(total[-1])


def texts_to_compare(blocks: DataFrame, found: DataFrame, shards: int) -> DataFrame:
    """The bytes of each block's runs that need comparing, packed by shard."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            data, bounds, ids = opened(row)
            runs = window_runs(data, bounds, ids)
            wanted = flagged(row["found"], "compare")
            own, _ = runs.earliest()
            own = own[np.isin(runs.text[own], wanted)]
            order, bounds, shard = by_shard(runs.mark[own], shards)
            k = own[order]
            size = runs.last[k] + WINDOW - runs.first[k]
            packs = [binaries(values, bounds) for values in (runs.text[k], runs.ids[k], size)]
            packs.append(binaries(gathered(data, runs.first[k], size), np.r_[0, np.cumsum(size)][bounds]))
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(np.full(len(shard), row["block"])), *packs], schema=PICKED)

    both = blocks.join(found.groupBy("block").agg(F.collect_list(F.struct("runs", "compare")).alias("found")), "block")
    return both.mapInArrow(pick, "shard long, block long, runs binary, docs binary, sizes binary, data binary")


PICKED = pa.schema([("shard", pa.int64()), ("block", pa.int64()), ("runs", pa.binary()), ("docs", pa.binary()), ("sizes", pa.binary()), ("data", pa.binary())])


def earliest_documents(table: pa.Table) -> pa.Table:
    """For each window of a shard's run texts, the smallest document that has it in one of them.

    The texts are sorted as one by suffix; equal windows are then neighbours whose common prefix is at
    least a window long.
    """
    text, doc, size = joined(table, "runs", np.uint64), joined(table, "docs", np.int64), joined(table, "sizes", np.int64)
    data = joined(table, "data", np.uint8)
    start = np.r_[0, np.cumsum(size)[:-1]]
    order = np.lexsort((doc, text))
    new = np.r_[True, np.diff(text[order]) != 0]
    place = np.empty(len(order), np.int64)
    place[order] = np.cumsum(new) - 1
    one = order[new]
    # Texts stand apart by a zero; UTF-8 has no byte 255, so one can be added to all others.
    ends = np.cumsum(size[one] + 1)
    begin = ends - size[one] - 1
    whole = np.zeros(ends[-1], np.uint8)
    whole[ranges(begin, size[one])] = data[ranges(start[one], size[one])] + 1
    windows = size[one] - WINDOW + 1
    owner = np.full(len(whole), -1, np.int64)
    owner[ranges(begin, windows)] = np.repeat(np.arange(len(one)), windows)
    sorted_starts = suffix_order(whole)
    sorted_starts = sorted_starts[owner[sorted_starts] >= 0]
    views = np.lib.stride_tricks.sliding_window_view(whole, WINDOW)
    fresh = np.ones(len(sorted_starts), bool)
    for at in range(1, len(sorted_starts), SLICE // 4):
        part = sorted_starts[at - 1 : at + SLICE // 4]
        fresh[at : at + SLICE // 4] = (views[part[1:]] != views[part[:-1]]).any(axis=1)
    lows = np.minimum.reduceat(doc[one][owner[sorted_starts]], np.flatnonzero(fresh))
    low = np.zeros(len(whole), np.int64)
    low[sorted_starts] = lows[np.cumsum(fresh) - 1]
    row = owners(table, "runs")
    bounds, size = group_bounds(row), windows[place]
    lows = binaries(gathered(low, begin[place], size), np.r_[0, np.cumsum(size)][bounds])
    blocks = table.column("block").to_numpy()[row[bounds[:-1]]]
    return pa.Table.from_arrays([pa.array(blocks), binaries(text, bounds), binaries(size, bounds), lows], names=["block", "runs", "sizes", "lows"])


def covered_bytes(row: dict) -> np.ndarray:
    """Which bytes of a block lie in a window that an earlier document has."""
    data, bounds, ids = opened(row)
    runs = window_runs(data, bounds, ids)
    change = np.zeros(len(data) + 1, np.int64)
    all_of = runs.repeated(row["found"])
    np.add.at(change, runs.first[all_of], 1)
    np.add.at(change, runs.last[all_of] + WINDOW, -1)
    split = np.flatnonzero(np.isin(runs.text, flagged(row["found"], "split")) & ~all_of)
    if len(split):
        single = runs.windows(data, split)
        start = single.first[single.repeated(row["single"])]
        np.add.at(change, start, 1)
        np.add.at(change, start + WINDOW, -1)
    text, size, lows = (packed(row["compared"], c, k) for c, k in (("runs", np.uint64), ("sizes", np.int64), ("lows", np.int64)))
    if len(text):
        order, begin = np.argsort(text), np.r_[0, np.cumsum(size)[:-1]]
        at = np.minimum(np.searchsorted(text, runs.text, sorter=order), len(text) - 1)
        mine = np.flatnonzero((text[order[at]] == runs.text) & ~all_of)
        k = order[at[mine]]
        start = ranges(runs.first[mine], size[k])
        start = start[lows[ranges(begin[k], size[k])] < np.repeat(runs.ids[mine], size[k])]
        np.add.at(change, start, 1)
        np.add.at(change, start + WINDOW, -1)
    return np.cumsum(change[:-1]) > 0


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document; ``kept`` is its text without repeats.

    A byte is removed when it lies in a string of ``WINDOW`` bytes that a document with a smaller id has
    too.  Texts are read as UTF-8 and ``kept`` is binary, as a cut may fall inside a character.  Null texts
    are empty.  Rows with the same id do not count as earlier than each other, and ones without an id
    come after all others.  Other columns are ignored.

    Windows are filed under the least hash in them, so equal windows meet in one shard.  Runs of windows
    whose whole text is the same are settled by hash.  The rest, where repeats begin and end, are
    compared byte by byte in suffix order.  Where a frequent string is the least of very many different runs,
    their windows are settled one by one by their own hashes, which spreads them over all shards.
    """
    blocks = stored(text_blocks(docs), "text-blocks")
    total = blocks.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    shards = 1 + total // SHARD_BYTES
    found = stored(filed_runs(blocks, shards).groupBy("shard").applyInArrow(compare_runs, FOUND), "repeats")
    single = stored(filed_runs(blocks, shards, found).groupBy("shard").applyInArrow(compare_runs, FOUND), "single-repeats")
    picked = texts_to_compare(blocks, found, shards)
    compared = stored(picked.groupBy("shard").applyInArrow(earliest_documents, LOWS), "compared")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in single_rows(batches):
            gone, out = covered_bytes(row), []
            data = np.frombuffer(row["data"], np.uint8)
            for doc_id, low, high in zip(row["ids"], row["bounds"], row["bounds"][1:], strict=False):
                mine = gone[low:high]
                spans = int(np.count_nonzero(mine[1:] & ~mine[:-1])) + bool(mine[:1].any())
                out.append({"doc_id": doc_id, "n_bytes": high - low, "n_removed": int(mine.sum()), "n_spans": spans, "kept": data[low:high][~mine].tobytes()})
            yield pa.RecordBatch.from_pylist(out, CUT)

    whole = F.collect_list(F.struct("runs", "lowest", "split")).alias("found")
    alone = F.collect_list(F.struct("runs", "lowest")).alias("single")
    some = F.collect_list(F.struct("runs", "sizes", "lows")).alias("compared")
    both = blocks.join(found.groupBy("block").agg(whole), "block", "left").join(compared.groupBy("block").agg(some), "block", "left")
    both = both.join(single.groupBy("block").agg(alone), "block", "left")
    return both.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings that earlier documents have, as counts and a digest."""
    cut = remove_repeated_text(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
