"""Field extraction from raw JSON and CSV lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starsift.functions.numbers import finite_or_null, parse_decimal
from starsift.functions.sharing import evaluate_once

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_CSV_FIELD = rf"({_QUOTED_FIELD}(?=,)|[^,]*+),"


def parse_json_object(line: Column, fields: Sequence[str]) -> Column:
    """Parse the given top-level fields as variants; null unless the line is one strict JSON object.

    Spark's parser ignores any content after the first value on a line. To detect it, the line is
    wrapped in an array that ends with a checksum sentinel, which is parsed as the second element
    only if there is no trailing content.
    """
    checksum = F.xxhash64(line)
    wrapped = F.concat(
        F.lit('{"values":['),
        line,
        F.lit(',{"_checksum":'),
        checksum.cast("string"),
        F.lit("}]}"),
    )
    fields_ddl = ", ".join(
        [*(f"`{name}`: variant" for name in fields), "_checksum: bigint"]
    )
    schema = f"values array<struct<{fields_ddl}>>, corrupt string"
    options = STRICT_JSON | {"columnNameOfCorruptRecord": "corrupt"}

    def extract_single_object(parsed: Column) -> Column:
        values = parsed["values"]
        is_valid = parsed["corrupt"].isNull() & (
            F.get(values, 1)["_checksum"] == checksum
        )
        return F.when(is_valid, F.get(values, 0))

    return evaluate_once(F.from_json(wrapped, schema, options), extract_single_object)


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Convert a finite JSON number or decimal string to a double, otherwise return null."""
    value_type = F.schema_of_variant(value)
    return F.when(value_type == "STRING", parse_decimal(value.cast("string"))).when(
        value_type != "BOOLEAN", finite_or_null(value.try_cast("double"))
    )


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields.

    Quoted fields may contain commas and escaped (doubled) quotes.
    """

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED_FIELD}\z"), unescaped).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD))
    return F.transform(fields, unquote)
