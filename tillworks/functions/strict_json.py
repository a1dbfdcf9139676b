"""Parse JSON against a schema without type coercion.

``from_json`` coerces the number 7 to the string "7" and accepts trailing content. A quality gate must
not pass on ``"validated_status": "true"``, so documents are parsed to VARIANT and each field is
extracted only if its JSON type matches the schema.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark exposes this only as a session config."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """Parse the text to VARIANT, returning null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value. Wrapping the text in an array, with its own hash as a
    trailing sentinel, forces the parser to consume the whole input and lets us verify that it did.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_complete = (
        F.try_variant_get(wrapped, "$[1]", "bigint") == sentinel
    ) & text.rlike(r"\A\s*\{")
    return F.when(is_complete, F.try_variant_get(wrapped, "$[0]", "variant"))


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Convert a VARIANT to structs, arrays, strings, booleans and bigints.

    Missing values and JSON type mismatches become null without affecting other fields or elements.
    Field names are case-sensitive.
    """
    if isinstance(data_type, StructType):
        return F.struct(
            *(
                cast_variant(
                    F.try_variant_get(value, f"$.{field.name}", "variant"),
                    field.dataType,
                ).alias(field.name)
                for field in data_type
            )
        )
    if isinstance(data_type, ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        return F.transform(
            elements, lambda element: cast_variant(element, data_type.elementType)
        )
    type_name = data_type.simpleString()
    return F.when(
        F.schema_of_variant(value) == type_name.upper(),
        F.try_variant_get(value, "$", type_name),
    )
