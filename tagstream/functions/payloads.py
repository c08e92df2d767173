"""JSON payload encoding and decoding, with strict syntax checks and lenient field types."""

import secrets
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from tagstream.functions.columns import ColumnOrName, as_column, evaluate_once
from tagstream.schemas import MESSAGE_SCHEMA, POST_SCHEMA

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
    "maxStringLen": str(2**31 - 1),
}

# The sentinel is random so payloads cannot spoof the envelope or number markers added below.
_SENTINEL = f"k{secrets.token_hex(8)}"

# Matches a number Spark coerced to a string, or the start of a structure that may contain one.
_REFORMATTED_VALUE_PATTERN = r"""\A(?:-?\d+\.\d+(?:E-?\d+)?\z|"-?Infinity"\z|[\[{])"""
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'


def _build_sentinel(dtype: DataType) -> tuple[DataType, str]:
    """Return ``dtype`` extended to hold the sentinel, and a matching sentinel value as JSON."""
    if isinstance(dtype, ArrayType):
        element_type, sentinel_json = _build_sentinel(dtype.elementType)
        return ArrayType(element_type), f"[{sentinel_json}]"
    if isinstance(dtype, StructType):
        return (
            StructType([*dtype.fields]).add(_SENTINEL, "boolean"),
            f'{{"{_SENTINEL}":true}}',
        )
    return dtype, f'"{_SENTINEL}"'


def _is_sentinel(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        return _is_sentinel(F.get(value, 0), dtype.elementType)
    return value[_SENTINEL] if isinstance(dtype, StructType) else value == _SENTINEL


def _drop_sentinel_field(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        return F.transform(
            value, lambda element: _drop_sentinel_field(element, dtype.elementType)
        )
    return value.dropFields(_SENTINEL) if isinstance(dtype, StructType) else value


def _parse_single_value(payload: ColumnOrName, dtype: DataType) -> Column:
    """Parse exactly one UTF-8 JSON value into a struct with a ``value`` field, or return null.

    ``from_json`` stops after the first value and would accept ``{} junk``. To detect this, the
    payload is wrapped in an array and followed by a sentinel: anything but a single value either
    breaks the syntax or shifts the sentinel from index 1. Spark flags both syntax errors and type
    mismatches as corrupt, so the few flagged payloads are reparsed untyped to distinguish them.
    """
    element_type, sentinel_json = _build_sentinel(dtype)
    text = F.try_validate_utf8(as_column(payload).cast("string"))
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{sentinel_json}],"_end":true}}')
    )
    syntax_schema = StructType().add("_end", "boolean").add("_fault", "string")
    typed_schema = StructType(
        [StructField(_SENTINEL, ArrayType(element_type)), *syntax_schema.fields]
    )
    syntax_ok = F.from_json(envelope, syntax_schema, _STRICT_JSON_OPTIONS)[
        "_fault"
    ].isNull()

    def unwrap(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        is_valid = _is_sentinel(F.get(values, 1), dtype) & (
            parsed["_fault"].isNull() | syntax_ok
        )
        return F.when(
            is_valid, F.struct(_drop_sentinel_field(values[0], dtype).alias("value"))
        )

    return evaluate_once(
        F.from_json(envelope, typed_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def _may_contain_strings(dtype: DataType) -> bool:
    return isinstance(dtype, StringType | ArrayType | StructType)


def _may_be_reformatted(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, ArrayType):
        return F.exists(
            value, lambda element: _may_be_reformatted(element, dtype.elementType)
        )
    if isinstance(dtype, StructType):
        text_fields = (field for field in dtype if _may_contain_strings(field.dataType))
        checks = (
            _may_be_reformatted(value[field.name], field.dataType)
            for field in text_fields
        )
        return reduce(or_, checks, F.lit(False))
    return (
        value.rlike(_REFORMATTED_VALUE_PATTERN)
        if _may_contain_strings(dtype)
        else F.lit(False)
    )


def _restore_number_text(value: Column, quoted: Column, dtype: DataType) -> Column:
    """Replace strings in ``value`` with those from ``quoted``, parsed with numbers as strings."""
    if isinstance(dtype, ArrayType):
        return F.zip_with(
            value, quoted, lambda a, b: _restore_number_text(a, b, dtype.elementType)
        )
    if isinstance(dtype, StructType):
        names = dtype.names
        dtypes = (field.dataType for field in dtype)
        fields = (
            _restore_number_text(value[n], quoted[n], t).alias(n)
            for n, t in zip(names, dtypes)
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, StringType):
        return F.regexp_replace(quoted, f'"?<{_SENTINEL}|{_SENTINEL}>"?', "")
    return value


def _parse_preserving_numbers(
    payload: ColumnOrName, dtype: ArrayType | StructType
) -> Column:
    """Parse with :func:`_parse_single_value`, preserving the text of numbers coerced to strings.

    Spark would reformat ``1e2`` as ``100.0``. The few payloads with a potentially reformatted
    string are reparsed with every number quoted and wrapped in sentinel markers.
    """
    text = as_column(payload).cast("string")
    marked_json = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"<{_SENTINEL}$2{_SENTINEL}>"'
    )

    def restore(value: Column) -> Column:
        quoted = _parse_single_value(marked_json, dtype)["value"]
        restored = evaluate_once(
            quoted, lambda quoted: _restore_number_text(value, quoted, dtype)
        )
        return F.when(_may_be_reformatted(value, dtype), restored).otherwise(value)

    return evaluate_once(_parse_single_value(payload, dtype)["value"], restore)


def decode_json(
    payload: ColumnOrName, schema: StructType = MESSAGE_SCHEMA, strict: bool = False
) -> Column:
    """Decode bytes or text into a struct, or null if the input is not a single UTF-8 JSON object.

    Missing and mistyped fields are null, except that non-string values in string fields are kept
    as JSON text. With ``strict``, any :func:`payload_error` fails the query instead.
    """
    record = _parse_preserving_numbers(payload, schema)
    if not strict:
        return record

    def validate(decoded: Column) -> Column:
        error = payload_error(payload, decoded, schema)
        message = F.concat_ws(
            " ", F.lit("rejected payload:"), error["reason"], error["bad_field"]
        )
        return F.when(error.isNull(), decoded).otherwise(F.raise_error(message))

    return evaluate_once(record, validate)


def decode_json_array(
    content: ColumnOrName, schema: StructType = POST_SCHEMA
) -> Column:
    """Decode file content, returning null unless it is a single JSON array of objects."""
    records = _parse_preserving_numbers(content, ArrayType(schema))
    return evaluate_once(
        records, lambda items: F.when(F.forall(items, F.isnotnull), items)
    )


def payload_error(
    payload: ColumnOrName, decoded: Column, schema: StructType = MESSAGE_SCHEMA
) -> Column:
    """Return the strict validation error as ``(reason, bad_field)``, or null for a valid payload.

    ``decoded`` is the :func:`decode_json` result for the payload. The reason is ``empty``,
    ``not_json``, ``not_object`` or ``bad_type``. For ``bad_type``, ``bad_field`` names the first
    mistyped field. Only payloads with a null record or field are reparsed.
    """
    non_string_names = [
        field.name for field in schema if field.dataType != StringType()
    ]
    string_schema = StructType(
        [StructField(name, StringType()) for name in non_string_names]
    )

    def build_error(reason: str, field: str | None = None) -> Column:
        return F.struct(
            F.lit(reason).alias("reason"),
            F.lit(field).cast("string").alias("bad_field"),
        )

    def find_type_error(raw: Column) -> Column:
        return F.coalesce(
            *(
                F.when(
                    raw[name].isNotNull() & decoded[name].isNull(),
                    build_error("bad_type", name),
                )
                for name in non_string_names
            )
        )

    is_json = _parse_single_value(payload, StringType()).isNotNull()
    error = F.when(
        F.coalesce(F.octet_length(payload), F.lit(0)) == 0, build_error("empty")
    ).when(
        decoded.isNull(),
        F.when(is_json, build_error("not_object")).otherwise(build_error("not_json")),
    )
    if not non_string_names:
        return error
    has_null = F.array_contains(
        F.array(*(decoded[name].isNull() for name in non_string_names)), True
    )
    return error.when(
        has_null,
        evaluate_once(
            _parse_single_value(payload, string_schema)["value"], find_type_error
        ),
    )


def encode_json(*fields: ColumnOrName) -> Column:
    """Serialize ``fields`` as a single-line JSON object in UTF-8 bytes, including null fields."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")
