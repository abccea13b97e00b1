"""The JSON codec of topic messages.

Encoding turns the flat record into compact camelCase JSON; decoding parses a
message value back against the fixed wire schema. Decoding is permissive: a
field of the wrong type is NULL, and a value that is NULL, not JSON or not an
object gives a row whose fields are all NULL. Zone-less times are read in the
session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedstats import schemas

# Times are written in UTC with microseconds, so decoding gives back the exact
# instant that was encoded.
WIRE_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A date and a time of day, with optional seconds, fraction and offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

# Field of the object that is put after a value to see where the value ends.
END_MARK = "end-of-value-7f3a"

DECODE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ENCODE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": WIRE_TIMESTAMP_FORMAT}


def decode_value(value: Column | str) -> Column:
    """Message bytes as a UTF-8 string."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def decode_fields(messages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the wire fields of each message's ``value``.

    The value is parsed as the first of two elements of an array, and the second
    one must be found as it was put there: text after the object, closing
    brackets included, makes the value invalid. The record is expanded by a generator: a filter on
    a field then stays above the parse in the plan and does not repeat it.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType() if f.name == "created" else f.dataType) for f in schemas.WIRE])
    texts = texts.add(END_MARK, T.BooleanType())
    parsed = F.from_json(F.concat(F.lit("["), decode_value("value"), F.lit(f',{{"{END_MARK}":true}}]')), T.ArrayType(texts), DECODE_OPTIONS)

    def record(values: Column) -> Column:
        only = F.get(values, F.lit(0))
        fields = {f.name: only[f.name] for f in schemas.WIRE}
        fields["created"] = F.when(fields["created"].rlike(ISO_DATE_TIME), fields["created"].try_cast("timestamp"))
        return F.when((F.size(values) == 2) & F.get(values, F.lit(1))[END_MARK], F.struct(*(c.alias(name) for name, c in fields.items())))

    return messages.select(*keep, F.inline(F.transform(F.array(parsed), record)))


def encode_record(df: DataFrame) -> Column:
    """JSON text of the flat record columns of ``df`` (NULLs kept as null)."""
    fields = [F.col(rec).alias(wire) for wire, rec in schemas.WIRE_TO_RECORD.items()]
    return F.to_json(F.struct(*fields), ENCODE_OPTIONS)
