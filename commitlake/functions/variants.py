"""Strict JSON parsing using the VARIANT type.

With plain types, `from_json` coerces numbers in string fields and returns null for a missing key,
a JSON null and a type mismatch alike. The ingestion rules distinguish these cases, so values are
parsed as variants first: a missing key is a SQL null, and anything else keeps its JSON type.
"""

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# An ISO 8601 timestamp with Z or a zone offset, with or without separators. Seconds are optional.
_ISO_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?|\d{8}T\d{4}(\d\d([.,]\d+)?)?)(Z|[+-]\d\d(:?\d\d)?)\z"
_TIMESTAMP_PREFIX_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d):?"


def array_elements(text: str) -> str:
    """Parse a string containing exactly one JSON array into variants; return null for any other input.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the input
    is wrapped in an outer array and followed by a sentinel derived from its hash. The sentinel is
    parsed as the second element only if the array consumed the entire input.
    """
    parsed_pair = f"from_json(concat('[', {text}, ',[', xxhash64({text}), ']]'), 'array<array<variant>>', {_STRICT_JSON_OPTIONS})"
    sentinel_matches = f"try_cast(get(get(pair, 1), 0) AS bigint) = xxhash64({text})"
    # Bind the parsed pair to a lambda variable to avoid reparsing it for each reference.
    return f"transform(array({parsed_pair}), pair -> if({sentinel_matches}, pair[0], NULL))[0]"


def array_elements_with_text(text: str) -> str:
    """Like `array_elements`, but return each element as a struct of the variant `value` and its JSON `text`.

    Reparsing the array as strings is much faster than serializing the variants. However, it strips
    the quotes from string elements, so it is only used for objects.
    """
    element = f"struct(value, if({is_object('value')}, raw, to_json(value)) AS text)"
    return f"zip_with({array_elements(text)}, from_json({text}, 'array<string>'), (value, raw) -> {element})"


def is_object(value: str) -> str:
    """Check whether a variant is a JSON object."""
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def has_value(value: str) -> str:
    """Check whether a variant is present and is not a JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def strict_cast(value: str, sql_type: str) -> str:
    """Cast a variant to string, int, bigint or timestamp; return null if the JSON value is not of that type."""
    if sql_type == "timestamp":
        text = f"regexp_extract(try_cast({value} AS string), r'{_ISO_TIMESTAMP_PATTERN}', 0)"
        with_separators = f"regexp_replace(replace({text}, ',', '.'), r'{_TIMESTAMP_PREFIX_PATTERN}', '$1-$2-$3T$4:$5:')"
        normalized = f"regexp_replace({with_separators}, ':(?=[Z+-])', ':00')"
        return (
            f"nvl(try_cast({text} AS timestamp), try_cast({normalized} AS timestamp))"
        )
    json_type = "STRING" if sql_type == "string" else "BIGINT"
    return f"if(schema_of_variant({value}) = '{json_type}', try_cast({value} AS {sql_type}), NULL)"


def evaluate_once(**columns: str) -> str:
    """Build a select expression that yields the named columns without re-evaluating expensive expressions.

    Predicate pushdown inlines a projected expression into every downstream filter that references it.
    Spark does not do this for generator output.
    """
    return f"inline(array(struct({', '.join(f'{expr} AS {name}' for name, expr in columns.items())})))"
