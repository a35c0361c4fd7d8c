"""Loose JSON reports: tolerant parsing into variants, and a walker for names at any depth.

Parsing runs in the JVM with ``try_parse_json``: the whole text first, then the
span from the first ``{`` to the last ``}``, then from the first ``[`` to the
last ``]``.  Only objects and arrays are accepted.

The other helpers read names and types from parts of such a variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermart.functions.text import strip_space

INTEGER_VARIANT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# Keys that name a model or a column in list elements, in order of preference.
ITEM_MODEL_KEYS = ("unique_id", "model", "model_name", "node", "name")
ITEM_COLUMN_KEYS = ("column", "column_name", "target_column", "source_column")
# Top-level lists of models and of columns, and the keys read from their objects.
TOP_MODEL_LISTS = ("impacted_models", "downstream_models", "models", "downstream_nodes")
TOP_MODEL_KEYS = ("unique_id", "name", "model")
TOP_COLUMN_LISTS = ("impacted_columns", "downstream_columns", "columns")
TOP_COLUMN_KEYS = ("name", "column", "column_name")

# JSON of values that count as absent: null, false, zero and empty text, lists and objects.
SAYS_NOTHING = r'^(null|false|-?0+(\.0*)?([eE][-+]?[0-9]+)?|""|\[\]|\{\})$'


def _last_index(text: Column, char: str) -> Column:
    """1-based position of the last ``char`` in ``text``; 0 when absent."""
    from_end = F.instr(F.reverse(text), char)
    return F.when(from_end > 0, F.length(text) - from_end + 1).otherwise(F.lit(0))


def _between(text: Column, open_char: str, close_char: str) -> Column:
    start, end = F.instr(text, open_char), _last_index(text, close_char)
    return F.when((start > 0) & (start < end), F.substring(text, start, end - start + 1))


def _parse_exactly(text: Column) -> Column:
    """The one JSON value that ``text`` is; NULL when anything stands after it.

    The parser stops after the first value, so the text must also parse as a list element and as a field.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(alone & field, F.try_parse_json(text))


def parse_payload(output: Column) -> Column:
    """Struct (text, payload) of the first candidate that parses as a JSON object or array.

    ``payload`` is a variant; both fields are NULL when no candidate parses.
    """
    text = strip_space(output)
    whole = F.when(text.startswith("{") | text.startswith("["), text)
    candidates = [whole, _between(text, "{", "}"), _between(text, "[", "]")]
    parsed = [_parse_exactly(c) for c in candidates]
    chosen_text = F.coalesce(*[F.when(p.isNotNull(), c) for p, c in zip(parsed, candidates)])
    return F.struct(chosen_text.alias("text"), F.coalesce(*parsed).alias("payload"))


def is_integer(value: Column) -> Column:
    return F.schema_of_variant(value).isin(*INTEGER_VARIANT_TYPES)


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == F.lit("STRING")


def variant_string(value: Column) -> Column:
    return F.variant_get(value, "$", "string")


# ---------------------------------------------------------------- names at any depth

def is_list(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>").isNotNull()


def is_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>").isNotNull()


def first_name(node: Column, keys: tuple[str, ...]) -> Column:
    """The trimmed text under the first of ``keys`` whose value says anything; NULL if that is no text."""
    values = [F.try_variant_get(node, f"$.{key}", "variant") for key in keys]
    chosen = F.coalesce(*(F.when(~F.to_json(v).rlike(SAYS_NOTHING), v) for v in values))
    return own_name(chosen)


def own_name(value: Column) -> Column:
    """The trimmed text of a string value; NULL for blank text and other values."""
    text = F.when(is_string(value), strip_space(variant_string(value)))
    return F.when(text != "", text)
