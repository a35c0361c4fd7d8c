"""Fill-in-the-middle training texts: cut a text twice between words and move its middle to the end.

Cuts are counted in units, a word with the white space before it, but a text is cut at bytes.  A
wavelet matrix over the classes of all bytes answers both how many units end before a byte and how
many characters start before it, so each cut is found by bisection without listing the units.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.tables import read_table
from ordermart.llm.word_arrays import SPACES, text_chunks

#: Marks before prefix, suffix and middle.  Texts that hold one stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
#: Seed of the draws, share of texts that are cut, and share of these that start with the suffix.
SEED = 42
CUT_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

#: A byte's class: bit 0, a unit ends with it; bit 1, it continues a character; bit 2, it is white space.
ENDS, CONTINUES, SPACE = 1, 2, 4
CLASS_BITS = 3
UNIT_ENDS = (ENDS, ENDS | CONTINUES, ENDS | SPACE)
CONTINUING = (CONTINUES, CONTINUES | ENDS)
CUTS = T.StructType().add("n", T.LongType()).add("prefix_chars", T.LongType()).add("middle_chars", T.LongType())
_IS_SPACE = np.isin(np.arange(256), list(SPACES))


class WaveletMatrix:
    """Ranks of small numbers: how often a value stands before a position.

    Level by level, from the highest bit, values are split stably into those with the bit clear and
    those with it set.  One running count per level then follows a position down to its value.
    """

    def __init__(self, values: np.ndarray, bits: int):
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(bits)):
            is_set = (values >> bit & 1).astype(bool)
            ones = np.zeros(len(values) + 1, np.int32)
            np.cumsum(is_set, out=ones[1:])
            self.levels.append((bit, ones, len(values) - int(ones[-1])))
            values = np.concatenate([values[~is_set], values[is_set]])

    def rank(self, value: int, at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` entries equal ``value``, for each position of ``at``."""
        low, high = np.zeros_like(at), at
        for bit, ones, zeros in self.levels:
            if value >> bit & 1:
                low, high = zeros + ones[low], zeros + ones[high]
            else:
                low, high = low - ones[low], high - ones[high]
        return high - low

    def ranks(self, values: tuple[int, ...], at: np.ndarray) -> np.ndarray:
        """How many of the first ``at`` entries are among ``values``."""
        return sum(self.rank(value, at) for value in values)


def byte_classes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class of each byte of texts that stand one after another, cut at ``bounds``."""
    space = _IS_SPACE[data]
    last = np.zeros(len(data), bool)
    last[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = True
    ends = last | (~space & np.r_[space[1:], True])
    return (ends * ENDS + (data >> 6 == 2) * CONTINUES + space * SPACE).astype(np.uint8)


def first_cut(matrix: WaveletMatrix, start: np.ndarray, end: np.ndarray, units: np.ndarray) -> np.ndarray:
    """The least position of each text before which ``units`` of its units end, by bisection on ranks."""
    wanted = matrix.ranks(UNIT_ENDS, start) + units
    low, high = start.copy(), end.copy()
    while (low < high).any():
        half = (low + high) // 2
        enough = matrix.ranks(UNIT_ENDS, half) >= wanted
        low, high = np.where(enough, low, np.minimum(half + 1, high)), np.where(enough, half, high)
    return low


@F.arrow_udf(CUTS)
def unit_cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text, and characters before its first and between its two cuts.

    The draws ``one`` and ``other`` choose how many units stand before the cuts, none and all included.
    """
    draws = np.stack([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)])
    found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
    for rows, raw, bounds in text_chunks(texts):
        matrix = WaveletMatrix(byte_classes(np.frombuffer(raw, np.uint8), bounds), CLASS_BITS)
        start, end = bounds[:-1], bounds[1:]
        n = matrix.ranks(UNIT_ENDS, end) - matrix.ranks(UNIT_ENDS, start)
        at = np.sort(draws[:, rows.start : rows.stop] % (n + 1), axis=0)
        cuts = [start, *(first_cut(matrix, start, end, units) for units in at)]
        chars = np.diff([cut - matrix.ranks(CONTINUING, cut) for cut in cuts], axis=0)
        found.append((n, *chars))
    columns = [pa.array(np.concatenate(parts).astype(np.int64)) for parts in zip(*found, strict=True)]
    return pa.StructArray.from_arrays(columns, names=CUTS.names)


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that follow from a document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every document.

    ``n`` counts units.  Form ``psm`` is prefix, suffix, middle, each after its mark; ``spm`` starts with
    the suffix; ``plain`` is the text itself, with null lengths.  Null texts count as empty; empty
    texts and those that hold a mark are plain.  The id alone decides on form and cuts, so reruns and
    repeated rows agree; rows without an id draw as for an empty one.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    chosen = docs.select("doc_id", text.alias("text"), F.array(*draws(F.col("doc_id"), seed)).alias("h"))
    cut = chosen.select("*", unit_cuts("text", F.col("h")[0], F.col("h")[1]).alias("cut"))
    form = (
        F.when((F.col("text") == "") | F.col("text").rlike(MARKS) | (F.col("h")[2] % 100 >= cut_percent), "plain")
        .when(F.col("h")[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    first, second = F.col("cut.prefix_chars"), F.col("cut.prefix_chars") + F.col("cut.middle_chars")

    def part(start: Column, size: Column) -> Column:
        return F.substring("text", (start + 1).cast("int"), size.cast("int"))

    prefix, middle = part(F.lit(0), first), part(first, F.col("cut.middle_chars"))
    suffix = part(second, F.char_length("text"))
    output = (
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    )
    is_cut = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", "cut.n", "form",
        F.when(is_cut, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(is_cut, F.col("cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, MARKS)
    return (
        F.when(form == "plain", output)
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.concat(parts[1], parts[3], parts[2]))
    )


def middle_last_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, lengths and digests of every document's training text, and of the text read back from it."""
    made = fill_in_middle(read_table(spark, tables_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
