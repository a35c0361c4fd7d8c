"""Unified diff hunk headers as arrays of line ranges, computed inside each row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import WHITE_SPACE_CLASS

# Line breaks: CR LF, LF, CR, vertical tab, form feed, the file, group and record
# separators, next line, and the Unicode line and paragraph separators.
LINE_BREAK = "\\r\\n|[\\n\\r\\x{0B}\\f\\x{1C}\\x{1D}\\x{1E}\\x{85}\\x{2028}\\x{2029}]"

# "@@ -a[,n] +b[,m] @@", anything may follow.
HUNK_HEADER = (
    f"^@@{WHITE_SPACE_CLASS}+-([0-9]+)(?:,([0-9]+))?{WHITE_SPACE_CLASS}+"
    f"\\+([0-9]+)(?:,([0-9]+))?{WHITE_SPACE_CLASS}+@@"
)


def _group(line: Column, idx: int) -> Column:
    return F.regexp_extract(line, HUNK_HEADER, idx)


def hunks(diff_text: Column) -> Column:
    """Array of hunk structs (base_start, base_len, head_start, head_len) in text order.

    A missing length means one line; a length of 0 stays 0.  Lines that are not
    well-formed headers are ignored.
    """
    lines = F.split(diff_text, LINE_BREAK, -1)
    headers = F.filter(lines, lambda line: line.rlike(HUNK_HEADER))

    def to_struct(line: Column) -> Column:
        def number(idx: int) -> Column:
            return _group(line, idx).try_cast("int")

        def length(idx: int) -> Column:
            text = _group(line, idx)
            return F.when(text == "", F.lit(1)).otherwise(number(idx))

        return F.struct(
            number(1).alias("base_start"),
            length(2).alias("base_len"),
            number(3).alias("head_start"),
            length(4).alias("head_len"),
        )

    return F.transform(headers, to_struct)
