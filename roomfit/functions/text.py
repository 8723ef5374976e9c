"""Text, list, JSON and value-shape expressions.

All helpers return ``Column`` expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the renters' id blacklists: a pipe or a tab.
ID_LIST_SEPARATORS = "[|\t]"

# Value shapes accepted by the typed feed columns.
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_token(c: Column | str, sep: str = ";") -> Column:
    """Text before the first separator; the whole text if there is none."""
    return F.substring_index(col_of(c), sep, 1)


def split_id_list(c: Column | str) -> Column:
    """Split a pipe- or tab-separated id list; no trimming, NULL stays NULL."""
    return F.split(col_of(c), ID_LIST_SEPARATORS)


def not_listed(id_list: Column, raw_list: Column, item: Column) -> Column:
    """True when the raw list is NULL or no token equals the item's text.

    A NULL item against a present list gives NULL, which a filter rejects.
    """
    return raw_list.isNull() | ~F.array_contains(id_list, item.cast("string"))


def normalize_label(c: Column | str, labels: Iterable[str], when_in: str, otherwise: str) -> Column:
    """Map a set of labels to one value and everything else, NULL included, to another."""
    return F.when(col_of(c).isin(list(labels)), F.lit(when_in)).otherwise(F.lit(otherwise))


def format_pair(key: Column | str, value: Column | str) -> Column:
    """``key:value`` text; a NULL value gives the bare key."""
    return F.concat_ws(":", col_of(key), col_of(value).cast("string"))


def json_entry(diff: Column | str, field: str) -> Column:
    """The text of a top-level JSON entry (objects as JSON text, strings unquoted)."""
    return F.get_json_object(col_of(diff), f"$.{field}")


def json_change(diff: Column | str, field: str) -> tuple[Column, Column]:
    """``old`` and ``new`` of a ``{field: {old, new}}`` diff entry, as text.

    The entry may be an object or a JSON string holding one; extracting in two
    steps handles both.  Missing, JSON null and malformed input give NULL.
    """
    entry = json_entry(diff, field)
    return F.get_json_object(entry, "$.old"), F.get_json_object(entry, "$.new")


def json_fields(c: Column | str) -> Column:
    """The top-level keys of text that is one JSON object and nothing else, as often as they occur; else NULL.

    Spark's JSON functions stop after the first value, so what follows it would
    go unseen.  Here the text stands inside a list and inside an object, and
    only one complete object fits both places.  One strict parse tells all.
    """
    c = col_of(c)
    text = F.concat(F.lit('{"listed":['), c, F.lit('],"inside":{"it":'), c, F.lit('},"end":0}'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.array(F.from_json(text, "listed array<map<string,string>>, end int", strict))
    # As an element of an array the parsed value has a name, so it is not parsed anew for each use.
    keys = F.transform(parsed, lambda p: F.when((F.size(p["listed"]) == 1) & (p["end"] == 0), F.map_keys(F.get(p["listed"], F.lit(0)))))
    return F.get(keys, F.lit(0))


def is_json_object(c: Column | str) -> Column:
    """True for text that is one JSON object and nothing else, False otherwise (NULL included)."""
    return json_fields(c).isNotNull()


def is_integer_text(c: Column | str, type_name: str = "bigint") -> Column:
    """Optional sign and digits, within the range of the integer type."""
    c = col_of(c)
    return c.rlike(INTEGER_TEXT) & c.try_cast(type_name).isNotNull()


def is_decimal_text(c: Column | str) -> Column:
    """Decimal or exponent notation."""
    return col_of(c).rlike(DECIMAL_TEXT)


def is_date_text(c: Column | str) -> Column:
    """Exactly ``yyyy-MM-dd`` and a real calendar day."""
    c = col_of(c)
    return c.rlike(DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def fits_type(c: Column | str, type_name: str) -> Column:
    """Whether non-empty text is valid for a declared column type."""
    t = type_name.lower()
    if t in ("bigint", "int", "smallint", "tinyint"):
        return is_integer_text(c, t)
    if t in ("double", "float"):
        return is_decimal_text(c)
    if t == "date":
        return is_date_text(c)
    return F.lit(True)


def parse_typed(c: Column | str, type_name: str) -> Column:
    """Text to a typed value; empty or invalid text gives NULL."""
    c = col_of(c)
    t = type_name.lower()
    if t == "string":
        return c
    if t == "date":
        return F.when(is_date_text(c), F.try_to_date(c, "yyyy-MM-dd"))
    return F.when(fits_type(c, t), c.try_cast(t))
