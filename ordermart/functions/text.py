"""String helpers: white space, model ids and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space characters, as Unicode's White_Space property plus the four
# ASCII information separators (U+001C..U+001F) that Python treats as space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of every kind, not only ASCII spaces."""
    return F.regexp_replace(text, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def normalize_expression(expr: Column) -> Column:
    """Canonical form of a SQL expression for comparison.

    White space is trimmed, every run of white space becomes one space, then the
    text is lower-cased with full Unicode case mapping.  String literals are
    lower-cased too, so an edit that only changes case is not a modification.
    """
    collapsed = F.regexp_replace(strip_space(expr), f"{WHITE_SPACE_CLASS}+", " ")
    return F.lower(collapsed)


def file_stem(path: Column) -> Column:
    """Text after the last ``/``, without a final ``.sql``."""
    return F.regexp_replace(F.substring_index(path, "/", -1), "\\.sql$", "")


def id_part(node_id: Column, n: int) -> Column:
    """The ``n``-th (1-based) dot-separated part of a node id, NULL when it has fewer parts."""
    return F.get(F.split(node_id, "\\.", -1), n - 1)


def id_parts_count(node_id: Column) -> Column:
    return F.size(F.split(node_id, "\\.", -1))


def project_of(node_id: Column) -> Column:
    """Project of a node id: its second dot-separated part, trimmed; NULL when missing or blank."""
    part = strip_space(id_part(node_id, 2))
    return F.when(part != "", part)
