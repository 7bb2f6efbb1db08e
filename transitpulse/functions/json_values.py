"""Strict JSON decoding inside the JVM.

`from_json` coerces numbers and objects in string fields to strings, and a single type mismatch can make it drop the
rest of a record. Such mismatches are common in feeds, so text is parsed into a VARIANT and cast to a declared schema
whose leaves stay VARIANT. A mistyped object or array becomes null without affecting other fields, and the leaf
readers below accept only the JSON type they are named for.

A VARIANT holds at most 128 MiB. Larger documents use a streaming parse, with each entry becoming a separate
VARIANT. Strings and numbers may have any length; nesting is limited to 1,000 levels.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from transitpulse.functions.text import ColumnOrName, as_column

MAX_DEPTH = 1_000
UNLIMITED = 2**31 - 1

# A VARIANT is at most a few times the size of its text, so a parse failure below this size means malformed JSON.
_ALWAYS_FITS_BYTES = 16 << 20
_CHARSET_ERROR_MESSAGE = "Spark would garble JSON text in this JVM: start it with LC_ALL=C.UTF-8 or -Dfile.encoding=UTF-8"


def stream_json(
    text: ColumnOrName, schema: str | DataType, max_depth: int = MAX_DEPTH
) -> Column:
    """Apply `from_json` with strict options. Fields outside `schema` are validated and skipped, not materialized."""
    limits = {
        "maxStringLen": str(UNLIMITED),
        "maxNumLen": str(UNLIMITED),
        "maxNestingDepth": str(max_depth),
    }
    return F.from_json(
        text,
        schema,
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", **limits},
    )


def parse_strictly(text: ColumnOrName, max_depth: int = MAX_DEPTH) -> Column:
    """Parse `text` for `read_json`; null unless it is exactly one well-formed JSON value that fits in a VARIANT.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel built from its hash. The sentinel is the second element only if there is no trailing
    content. The wrapper array counts as one level of `max_depth`.

    The sentinel starts with a non-ASCII character because Spark decodes VARIANT strings with the JVM's default
    charset. If that is not UTF-8, the task fails instead of returning garbled names.
    """
    digest = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit("é"), digest)

    def has_sentinel(pair: Column) -> Column:
        actual = F.get(pair, 1).cast("string")
        return F.when(actual == sentinel, True).when(
            actual.endswith(digest), F.raise_error(_CHARSET_ERROR_MESSAGE)
        )

    parsed = stream_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<variant>",
        max_depth,
    )
    return F.get(F.filter(F.array(parsed), has_sentinel), 0)


def is_well_formed(text: ColumnOrName, max_depth: int = MAX_DEPTH) -> Column:
    """Check that `text` is exactly one JSON value without materializing it, so any size works. Never null.

    The parser must skip the text and reach a sentinel twice: with the text as an object field and inside an array.
    Only a single value is valid in both positions.
    """
    sentinel = F.xxhash64(text)

    def reaches_sentinel(prefix: str, suffix: str) -> Column:
        parts = (
            F.lit('{"text":' + prefix),
            text,
            F.lit(suffix + ',"seal":'),
            sentinel.cast("string"),
            F.lit("}"),
        )
        return stream_json(F.concat(*parts), "seal long", max_depth)["seal"].eqNullSafe(
            sentinel
        )

    return reaches_sentinel("", "") & reaches_sentinel("[", "]")


def starts_as_object(text: ColumnOrName) -> Column:
    return as_column(text).rlike(r"\A\s*\{")


def is_json_object(text: ColumnOrName) -> Column:
    return starts_as_object(text) & is_well_formed(text)


def read_json(
    parsed: ColumnOrName, schema: str = "variant", member: str = ""
) -> Column:
    """Cast parsed JSON, or the field at the dotted path `member`, to `schema`; mismatched values become null."""
    return F.try_variant_get(F.get(parsed, 0), f"$.{member}" if member else "$", schema)


def decode_json(text: ColumnOrName, schema: str) -> Column:
    """Decode a single record with a struct schema; null unless it is a well-formed JSON object."""
    return read_json(parse_strictly(text), schema)


def decode_document(text: ColumnOrName, schema: str) -> Column:
    """Like `decode_json`, but for any size. `schema` must nest structs and arrays down to arrays of entries."""
    return F.coalesce(decode_json(text, schema), decode_oversized(text, schema))


def decode_oversized(text: ColumnOrName, schema: str) -> Column:
    """Decode a document too large for `parse_strictly`; null if the text is not a JSON object."""
    may_be_too_large = F.octet_length(text) > _ALWAYS_FITS_BYTES
    return F.when(
        may_be_too_large & is_json_object(text),
        _decode_in_chunks(as_column(text), StructType.fromDDL(schema)),
    )


def is_present(leaf: Column) -> Column:
    """Check that a field exists and is not JSON null."""
    return leaf.isNotNull() & ~F.is_variant_null(leaf)


def json_string(leaf: Column) -> Column:
    return F.when(F.schema_of_variant(leaf) == "STRING", leaf.cast("string"))


def json_integer(leaf: Column, data_type: str = "long") -> Column:
    """Read a JSON integer; null if it has a fraction or exponent, or does not fit `data_type`."""
    return F.when(F.schema_of_variant(leaf) == "BIGINT", leaf.try_cast(data_type))


def json_number(leaf: Column) -> Column:
    return F.when(
        F.schema_of_variant(leaf).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        leaf.try_cast("double"),
    )


def _decode_in_chunks(text: Column, schema: StructType) -> Column:
    """Decode an object recursively, reading entries as VARIANTs and intermediate array elements as strings."""

    def is_entry(element_type: StructType) -> bool:
        return not all(isinstance(field.dataType, ArrayType) for field in element_type)

    def to_shallow_schema(data_type: DataType) -> DataType:
        if isinstance(data_type, ArrayType):
            return ArrayType(
                VariantType() if is_entry(data_type.elementType) else StringType()
            )
        return StructType(
            [
                StructField(field.name, to_shallow_schema(field.dataType))
                for field in data_type
            ]
        )

    def decode_value(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            fields = (
                decode_value(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        if is_entry(data_type.elementType):
            return F.transform(
                value, lambda entry: entry.try_cast(data_type.elementType)
            )
        return F.transform(
            value, lambda element: _decode_in_chunks(element, data_type.elementType)
        )

    return F.transform(
        F.array(stream_json(text, to_shallow_schema(schema))),
        lambda value: decode_value(value, schema),
    )[0]
