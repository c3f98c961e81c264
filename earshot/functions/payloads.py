"""Schema-based parsing of JSON strings.

Spark's parsers stop after the first value and ignore trailing content. Each string is therefore
wrapped in an envelope whose end marker parses correctly only if the string is exactly one value.
"""

from __future__ import annotations

from earshot.functions.casts import cast_string

_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'misfit')"
)


def parse(payload: str, sql_type: str, salvage: bool = False) -> str:
    """Parse ``payload`` as a single JSON value of ``sql_type``, returning null on failure.

    With ``salvage``, a nested value that does not match the schema leaves the other values intact.
    Only payloads with such a mismatch are reparsed, using the much slower variant parser.
    """
    schema = f"values array<{sql_type}>, ended boolean, misfit string"
    parsed = (
        f"array(from_json({_wrap_in_envelope(payload)}, '{schema}', {_JSON_OPTIONS}))"
    )
    if salvage:
        fallback = f"try_variant_get(try_parse_json({_wrap_in_envelope(payload)}), '$', 'struct<{schema}>')"
        parsed = (
            f"transform({parsed}, first -> if(first.misfit IS NULL, first, {fallback}))"
        )
    is_valid = "it.ended AND size(it.values) = 2 AND it.values[1] IS NULL"
    return f"transform({parsed}, it -> if({is_valid}, it.values[0], NULL))[0]"


def parse_json_fields(payload: str, schema: str) -> str:
    """Expand the JSON object in ``payload`` into columns, all null if it cannot be parsed.

    Spark cannot inline a generator expression into later filters, so each payload is parsed once.
    """
    return f"inline(array({parse(payload, f'struct<{schema}>')}))"


def is_json_object(payload: str) -> str:
    """Check whether ``payload`` is a JSON object."""
    return f"{parse(payload, 'map<string, string>')} IS NOT NULL"


def is_json(payload: str) -> str:
    """Check whether ``payload`` is a valid JSON value of any type."""
    return f"({parse(payload, 'string')} IS NOT NULL OR trim({payload}) = 'null')"


def variant_or_default(variant: str, sql_type: str, default: str) -> str:
    """Cast a variant field, using ``default`` if it is missing. An explicit null stays null."""
    value = cast_string(f"try_variant_get({variant}, '$', 'string')", sql_type)
    return f"if({variant} IS NULL, {default}, {value})"


def _wrap_in_envelope(payload: str) -> str:
    return f"""concat('{{"values":[', {payload}, ',null],"ended":true}}')"""
