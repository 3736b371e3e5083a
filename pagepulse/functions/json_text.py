"""Strict JSON object parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pagepulse.functions.columns import ColumnOrName
from pagepulse.schemas import LONG, merge_schemas, record

_SENTINEL_FIELD = "_seal"
_STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse JSON with the given schema, returning null unless the text is exactly one valid object.

    Missing or wrongly typed fields become null without affecting the others. On its own, ``from_json``
    cannot distinguish malformed input from ``{}`` and ignores content after the first value. Wrapping
    the text in an array with a trailing sentinel detects both cases in a single parse. The sentinel
    holds the text's hash, so input that closes the array early cannot forge it.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped,
        ArrayType(merge_schemas(schema, record(**{_SENTINEL_FIELD: LONG}))),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1)[_SENTINEL_FIELD] == checksum),
            items[0].dropFields(_SENTINEL_FIELD),
        )

    return F.transform(F.array(parsed), unwrap_if_valid)[0]
