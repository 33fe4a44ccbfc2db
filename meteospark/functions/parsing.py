"""Strict JSON and CSV parsing: values that do not match their type become null and are never coerced.

These helpers take and return SQL expression strings. They are applied to dozens of fields at once, and a SQL string
needs one JVM call where the equivalent ``Column`` expression needs thousands.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructType

from meteospark.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, schema_of

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

# Matches one CSV field: quoted with inner quotes doubled, or unquoted up to the next comma.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'

# Accepted CSV format for each type; the capture group is the part to cast.
_CSV_TYPE_PATTERNS = {
    BIGINT: r"([+-]?\d+)(?:\.0)?",
    INT: r"([+-]?\d+)(?:\.0)?",
    DOUBLE: r"([+-]?(?:\d++\.?\d*+|\.\d+)(?:[eE][+-]?\d+)?)",
    TIMESTAMP: r"((?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)",
}


def evaluate_once(**columns: str) -> str:
    """Build a select expression that evaluates each named expression once per row, regardless of downstream use.

    Predicate pushdown inlines a projected expression at every reference in a filter, which would parse the same
    string dozens of times. A generator acts as an optimization barrier, even if it yields only one row.
    The no-op ``transform`` excludes the expressions from codegen, where they would exceed the JVM's compilation limit.
    """
    fields = ", ".join(f"'{name}', {expr}" for name, expr in columns.items())
    return f"inline(transform(array(named_struct({fields})), only -> only))"


def parse_wrapped_json(text: str) -> str:
    """Wrap the text in a JSON array with its hash as the second element, and parse the result.

    Spark's JSON readers ignore anything after the first value. Inside an array, trailing content either causes
    a syntax error or shifts the hash from the second position, which ``is_single_object`` detects.
    """
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def is_single_object(text: str, wrapped_json: str) -> str:
    """Check that the text passed to ``parse_wrapped_json`` was exactly one valid JSON object."""
    return rf"(try_variant_get({wrapped_json}, '$[1]', 'bigint') <=> xxhash64({text}) AND {text} RLIKE r'\A\s*\{{')"


def parse_json_object(text: str, schema: StructType) -> str:
    """Parse the text into a struct, returning null unless it is exactly one valid JSON object matching the schema.

    The text is wrapped as in ``parse_wrapped_json``, except that the hash is stored in an object.
    """
    item_schema = StructType([*schema, *schema_of(_hash=BIGINT)])
    wrapper_schema = schema_of(
        items=ArrayType(item_schema), _corrupt_record=STRING
    ).simpleString()
    wrapped_json = (
        f"""concat('{{"items":[', {text}, ',{{"_hash":', xxhash64({text}), '}}]}}')"""
    )
    options = ", ".join(f"'{name}', '{value}'" for name, value in _STRICT_JSON.items())
    is_valid = (
        f"read._corrupt_record IS NULL AND get(read.items, 1)._hash = xxhash64({text})"
    )
    parsed = f"from_json({wrapped_json}, '{wrapper_schema}', map({options}))"
    return f"transform(array({parsed}), read -> IF({is_valid}, read.items[0], NULL))[0]"


def may_be_non_string(value: str) -> str:
    """Check whether a string from Spark's JSON reader starts like a number, array, object or boolean."""
    return rf"{value} RLIKE r'\A(?:[-\d\[{{]|true|false)'"


def cast_json_value(value: str, data_type: DataType) -> str:
    """Strictly cast a variant to ``data_type``. Quoted numbers are not numeric, and 55.0 is not an integer."""
    type_predicate = {DOUBLE: "NOT IN ('STRING', 'BOOLEAN')", STRING: "= 'STRING'"}.get(
        data_type, "= 'BIGINT'"
    )
    return f"IF(schema_of_variant({value}) {type_predicate}, {_safe_cast(value, data_type)}, NULL)"


def parse_quoted_number(value: str) -> str:
    """Parse a JSON string as a double if the entire string is a valid JSON number."""
    text = cast_json_value(value, STRING)
    return _safe_cast(
        rf"regexp_substr({text}, r'\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z')",
        DOUBLE,
    )


def is_not_json_type(value: str, *type_names: str) -> str:
    """Check that a JSON value has none of the given types ('OBJECT', 'ARRAY', 'VOID' for null, etc.); null if absent."""
    return f"schema_of_variant({value}) NOT RLIKE '^({'|'.join(type_names)})'"


def json_type_name(value: str) -> str:
    """Return the type name of a JSON value: 'object', 'list', 'text', 'boolean', 'null' or 'number'."""
    return f"""
        CASE substring_index(schema_of_variant({value}), '<', 1)
            WHEN 'OBJECT' THEN 'object'
            WHEN 'ARRAY' THEN 'list'
            WHEN 'STRING' THEN 'text'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'VOID' THEN 'null'
            ELSE 'number'
        END"""


def split_csv_fields(line: str) -> str:
    """Split a CSV record into unquoted fields, returning null if the quoting is malformed."""
    return rf"""
        CASE
            WHEN NOT contains({line}, '"') THEN split({line}, ',')
            WHEN {line} RLIKE r'\A(?:{_CSV_FIELD})(?:,(?:{_CSV_FIELD}))*+\z' THEN transform(
                regexp_extract_all({line} || ',', r'\G({_CSV_FIELD}),'),
                field -> IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field))
        END"""


def cast_csv_field(field: str, data_type: DataType) -> str:
    """Cast a CSV field to ``data_type``, returning null if empty or invalid. Only strings keep surrounding spaces."""
    content = (
        field
        if data_type == STRING
        else rf"regexp_extract({field}, r'\A *{_CSV_TYPE_PATTERNS[data_type]} *\z')"
    )
    return f"IF({field} <> '', {_safe_cast(content, data_type)}, NULL)"


def _safe_cast(value: str, data_type: DataType) -> str:
    """Cast to ``data_type``, returning null on overflow, including doubles that overflow to infinity."""
    cast_expr = f"try_cast({value} AS {data_type.simpleString()})"
    return (
        f"IF(abs({cast_expr}) < double('inf'), {cast_expr}, NULL)"
        if data_type == DOUBLE
        else cast_expr
    )
