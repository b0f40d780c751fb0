"""Encode flags, labels and model output as doubles."""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField


def indicator(condition: Column) -> Column:
    """Return 1.0 where the condition is true, and 0.0 where it is false or null."""
    return F.when(condition, 1.0).otherwise(0.0)


def encode_flag(col_name: str) -> Column:
    """Encode the exact string ``Yes`` as 1.0 and anything else as 0.0."""
    return indicator(F.col(col_name) == "Yes")


def encode_label(field: StructField) -> Column:
    """Encode true (boolean or case-insensitive string) as 1.0 and anything else as 0.0."""
    value = F.col(field.name)
    if isinstance(field.dataType, BooleanType):
        return indicator(value)
    if field.dataType.typeName() != "string":
        raise TypeError(
            f"{field.name} is {field.dataType.simpleString()}, not boolean or string"
        )
    return indicator(value.rlike(r"(?i)\Atrue\z"))


def is_binary(col_name: str) -> Column:
    """Check whether the column value is 0 or 1."""
    return F.col(col_name).isin(0.0, 1.0)


def positive_probability(field: StructField) -> Column:
    """Return the class 1 probability from a vector or array, or null if it is missing."""
    probabilities = F.col(field.name)
    if isinstance(field.dataType, VectorUDT):
        probabilities = F.when(
            probabilities.isNotNull(), vector_to_array(probabilities)
        )
    return F.get(probabilities, 1)


def verdict(score: Column) -> Column:
    """Threshold a class 1 probability into a predicted label. Exactly 0.5 maps to class 0."""
    return indicator(score > 0.5)
