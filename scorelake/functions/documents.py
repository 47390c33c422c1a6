"""Strict parsing of JSON documents that may not match the expected schema.

Use `extract_numbers_at_path` for all-or-nothing parsing. Use `parse_object` to diagnose invalid
documents: it keeps every member as a string, including duplicate keys. That would make ``7`` and
``"7"`` indistinguishable, so JSON strings are prefixed with a marker before parsing, and the
member accessors infer a value's type from its first character.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions.numbers import parse_decimal
from scorelake.functions.text import quoted

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# The closing quote is optional so that a truncated string is not rescanned from each quote in it.
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "~"
_MEMBERS_SCHEMA = "map<string,string>"


def extract_numbers_at_path(body: Column, *path: str) -> Column:
    """Return the values of the object at ``path`` as doubles, mapping JSON null to null.

    The result is null unless ``body`` is valid JSON with an object of such values at ``path``.
    """
    field_ddl = f"{quoted(path[-1])}: map<string,double>"
    for name in reversed(path[:-1]):
        field_ddl = f"{quoted(name)}: struct<{field_ddl}>"
    node = _parse_json_strict(body, f"struct<{field_ddl}, seal: string>")
    for name in path:
        node = node[name]
    return member_values(node)


def parse_object(body: Column) -> Column:
    """Parse ``body`` into a map of members, or null unless it is exactly one valid JSON object."""
    return _parse_json_strict(
        F.regexp_replace(body, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'),
        _MEMBERS_SCHEMA,
    )


def member(members: Column, name: str) -> Column:
    """Return the last value for the key ``name``, or null if it is missing or JSON null."""
    position_from_end = F.array_position(
        F.reverse(F.map_keys(members)), _STRING_MARKER + name
    )
    return F.get(
        F.map_values(members), (F.size(members) - position_from_end).cast("int")
    )


def member_values(members: Column) -> Column:
    """Return all member values, keeping only the last occurrence of a duplicate key."""
    return _deduplicate_members(members)["value"]


def extract_numeric_members(members: Column) -> Column:
    """Return ``name`` and ``number`` (null unless a JSON number) for each key's last occurrence."""

    def parse_entry(entry: Column) -> Column:
        number = entry["value"].try_cast("double").alias("number")
        return F.struct(F.substr(entry["key"], F.lit(2)).alias("name"), number)

    return F.transform(_deduplicate_members(members), parse_entry)


def as_object(value: Column) -> Column:
    """Parse a member value into a map of members, or null if it is not a JSON object."""
    return F.from_json(
        F.regexp_extract(value, r"(?s)\A\{.*", 0), _MEMBERS_SCHEMA, _STRICT_JSON_OPTIONS
    )


def as_number(value: Column) -> Column:
    """Parse a member value as a double if it is a JSON number or a strictly numeric string."""
    parsed_string = parse_decimal(F.substr(value, F.lit(2)))
    return F.when(value.startswith(_STRING_MARKER), parsed_string).otherwise(
        value.try_cast("double")
    )


def _deduplicate_members(members: Column) -> Column:
    """Return the entries of a parsed object, keeping the last occurrence of each key."""

    def keep_last_per_key(sorted_entries: Column) -> Column:
        def is_last(item: Column, index: Column) -> Column:
            return ~item["name"].eqNullSafe(F.get(sorted_entries, index + 1)["name"])

        deduplicated = F.transform(
            F.filter(sorted_entries, is_last), lambda item: item.dropFields("name")
        )
        return F.sort_array(deduplicated)["entry"]

    def add_sort_keys(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("name"), index.alias("no"), entry.alias("entry")
        )

    def get_unique_entries(parsed: Column) -> Column:
        entries = F.map_entries(parsed)
        has_unique_keys = F.size(F.array_distinct(F.map_keys(parsed))) == F.size(parsed)
        sorted_entries = F.sort_array(F.transform(entries, add_sort_keys))
        return F.when(has_unique_keys, entries).otherwise(
            _evaluate_once(sorted_entries, keep_last_per_key)
        )

    return _evaluate_once(members, get_unique_entries)


def _parse_json_strict(body: Column, object_type: str) -> Column:
    """Parse ``body`` as ``object_type``, which must allow a ``seal`` field; null if invalid.

    ``from_json`` ignores anything after the first value. To detect such trailing text, the body
    is parsed as the first element of an array that must end in a sentinel holding the body's hash.
    """

    def parse(text: Column) -> Column:
        checksum = F.xxhash64(text).cast("string")
        wrapped = F.concat(
            F.lit('{"parts":['), text, F.lit(',{"seal":"'), checksum, F.lit('"}]}')
        )

        def unwrap_if_valid(parsed: Column) -> Column:
            parts = parsed["parts"]
            has_sentinel = (F.size(parts) == 2) & (F.get(parts, 1)["seal"] == checksum)
            return F.when(parsed["corrupt"].isNull() & has_sentinel, F.get(parts, 0))

        schema = f"parts array<{object_type}>, corrupt string"
        return _evaluate_once(
            F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
        )

    return _evaluate_once(body, parse)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)
