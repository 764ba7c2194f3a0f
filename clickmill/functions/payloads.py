"""Strict parsing of JSON message payloads.

By default, ``from_json`` accepts single quotes and trailing garbage, parses the string "NaN" as
a number, accepts unquoted Infinity, reformats numbers in string fields, and keeps the earlier
value when a duplicate key has the wrong type. These expressions handle those cases strictly and
distinguish a type mismatch from a missing field.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickmill.functions.numbers import is_finite
from clickmill.schemas import ID_FIELDS, PAYLOAD

_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}

# The parser stops after the first value. To detect trailing content, each payload is parsed as the
# first element of an array and is valid only if this sentinel immediately follows it.
_SENTINEL_FIELD = "event_type"
_SENTINEL_VALUE = "end of payload"
_SENTINEL_ITEM = f'{{"{_SENTINEL_FIELD}":"{_SENTINEL_VALUE}"}}'

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Match simple, well-formed field values. The groups capture just enough to identify the JSON type.
_PLAIN_TEXT = r'(: ?")[^"\\\x00-\x1f]*+(")'
_PLAIN_NUMBER = r"(: ?[1-9])\d*+(?:\.\d++)?(?=[,}])"

# Outside strings, a capital I can only be part of Infinity or INF, which are not valid JSON.
_BARE_INFINITY = rf'(?s)\A(?:"{_STRING_CONTENT}"|[^"I]++)*+I'

# Captures everything before the next unquoted number, then the number itself.
_NEXT_BARE_NUMBER = (
    rf'(?s)\G((?:"{_STRING_CONTENT}"|[^"\dN-]++)*+)(NaN|-?\d[\d.eE+-]*+)'
)

# Matches the parser's output for an unquoted number in a string field.
_REFORMATTED_NUMBER = r'\A(?:-?\d[\d.E-]*+|"(?:NaN|-?Infinity)")\z'


def _decode_payload(payload: Column) -> Column:
    """Decode a payload to a string; null if it contains invalid UTF-8 or an unquoted infinity."""
    text = payload.cast("string")
    has_infinity = (text.contains("Inf") | text.contains("INF")) & text.rlike(
        _BARE_INFINITY
    )
    return F.when(~has_infinity, F.try_validate_utf8(text))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def _parse_object(payload: Column, object_type: str) -> Column:
    """Parse a payload as ``object_type``; null unless it is exactly one matching UTF-8 JSON object."""
    wrapped = F.concat(
        F.lit('{"items":['), _decode_payload(payload), F.lit(f",{_SENTINEL_ITEM}]}}")
    )

    def unwrap(envelope: Column) -> Column:
        items = envelope["items"]
        is_complete = (F.size(items) == 2) & (
            F.get(items, 1)[_SENTINEL_FIELD] == _SENTINEL_VALUE
        )
        return F.when(envelope["fault"].isNull() & is_complete, F.get(items, 0))

    return _evaluate_once(
        F.from_json(wrapped, f"items array<{object_type}>, fault string", _OPTIONS),
        unwrap,
    )


def json_integer(value: Column) -> Column:
    """Cast a variant to long if it holds a 64-bit integer, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_number(value: Column) -> Column:
    """Cast a variant to double if it holds an unquoted number or NaN, otherwise return null."""
    return F.when(
        F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("double"),
    )


def json_text(value: Column) -> Column:
    """Cast a variant to string if it holds a JSON string, otherwise return null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_present(value: Column) -> Column:
    """Return whether a variant field is present and not JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


NUMBER_READERS = {**dict.fromkeys(ID_FIELDS, json_integer), "price": json_number}
_STRING_FIELDS = [name for name in PAYLOAD.names if name not in NUMBER_READERS]


def _may_be_reformatted(text: Column) -> Column:
    # Reformatted numbers sort before all letters, so the comparison skips the regex for most strings.
    return F.coalesce((text < ":") & text.rlike(_REFORMATTED_NUMBER), F.lit(False))


def as_sent(payload: Column) -> Column:
    """Parse the ``PAYLOAD`` fields, keeping numeric fields as variants to preserve their JSON types.

    A number in a string field is read from a copy of the payload with all numbers quoted, which
    preserves its original formatting.
    """
    fields = (
        f"{name}:{'variant' if name in NUMBER_READERS else 'string'}"
        for name in PAYLOAD.names
    )
    quoted_payload = F.regexp_replace(
        _decode_payload(payload), _NEXT_BARE_NUMBER, '$1"$2"'
    )

    def merge_versions(parsed: Column) -> Column:
        raw, quoted = parsed[0], parsed[1]
        strings = {
            name: F.when(_may_be_reformatted(raw[name]), quoted[name]).otherwise(
                raw[name]
            )
            for name in _STRING_FIELDS
        }
        return F.when(
            raw.isNotNull(),
            F.struct(
                *(strings.get(name, raw[name]).alias(name) for name in PAYLOAD.names)
            ),
        )

    versions = F.array(payload.cast("string"), quoted_payload)
    object_type = f"struct<{','.join(fields)}>"
    return _evaluate_once(
        F.transform(versions, lambda text: _parse_object(text, object_type)),
        merge_versions,
    )


def _convert_field_types(sent: Column) -> Column:
    numbers = {name: reader(sent[name]) for name, reader in NUMBER_READERS.items()}
    fields = (numbers.get(name, sent[name]).alias(name) for name in PAYLOAD.names)
    type_mismatches = (
        is_present(sent[name]) & number.isNull() for name, number in numbers.items()
    )
    return F.when(
        sent.isNotNull(),
        F.struct(*fields, F.greatest(*type_mismatches).alias("lost_number")),
    )


def decode_payload(payload: Column) -> Column:
    """Decode a payload into a struct of the ``PAYLOAD`` fields; null unless it is a UTF-8 JSON object.

    A numeric field with the wrong type becomes null and sets the additional ``lost_number`` flag.
    Payloads that pass validation are parsed once; the rest fall back to the slower :func:`as_sent`.
    """

    def validate_or_reparse(event: Column) -> Column:
        is_valid = event.isNotNull() & (
            event["price"].isNull() | is_finite(event["price"])
        )
        is_valid &= ~F.exists(
            F.array(*(event[name] for name in _STRING_FIELDS)), _may_be_reformatted
        )
        fallback = _evaluate_once(as_sent(payload), _convert_field_types)
        return F.when(is_valid, event.withField("lost_number", F.lit(False))).otherwise(
            fallback
        )

    return _evaluate_once(
        _parse_object(payload, PAYLOAD.simpleString()), validate_or_reparse
    )


def skeleton(payload: Column) -> Column:
    """Normalise a payload by emptying simple strings and truncating simple numbers to one digit.

    The result has the same fields and types, and is well-formed only if the payload is. Millions
    of payloads normalise to the same value.
    """
    field_pattern = rf'(?s)("{_STRING_CONTENT}")(?:{_PLAIN_TEXT}|{_PLAIN_NUMBER})?'
    return F.regexp_replace(_decode_payload(payload), field_pattern, "$1$2$3$4")


def field_types(payload: Column) -> Column:
    """Return ``(field_name, json_type)`` for each top-level field, keeping the last of any duplicate keys."""
    # Prefix strings with an apostrophe so they stay identifiable after all values are parsed as strings.
    marked = F.regexp_replace(
        _decode_payload(payload), f'"({_STRING_CONTENT})"', '"\'$1"'
    )

    def describe_field(entry: Column) -> Column:
        value = entry["value"]
        json_type = (
            F.when(value.isNull(), "null")
            .when(value.startswith("'"), "string")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )
        name = F.substr(entry["key"], F.lit(2))
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    def deduplicate_entries(fields: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            later_keys = F.slice(F.map_keys(fields), index + 2, F.size(fields))
            return ~F.array_contains(later_keys, entry["key"])

        return F.filter(F.map_entries(fields), is_last_occurrence)

    return F.transform(
        _evaluate_once(
            _parse_object(marked, "map<string,string>"), deduplicate_entries
        ),
        describe_field,
    )
