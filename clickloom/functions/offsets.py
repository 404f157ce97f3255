"""Expressions for the Kafka offset ranges stored as strings on archived events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys in an event's source properties map, also used as the archive's column names.
LINEAGE_KEYS = ("topic", "kafkapartition", "fromoffset", "untiloffset")


def parse_offset(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a long; return null for any other input."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.cast("long"))


def lineage_map(
    topic: Column, partition: Column, from_offset: Column, until_offset: Column
) -> Column:
    values = (
        value.cast("string") for value in (topic, partition, from_offset, until_offset)
    )
    return F.map_from_arrays(F.lit(list(LINEAGE_KEYS)), F.array(*values))


def lineage_columns(properties: Column) -> list[Column]:
    """Extract the four lineage columns, which are null for events not read from a broker."""
    return [F.try_element_at(properties, F.lit(key)).alias(key) for key in LINEAGE_KEYS]
