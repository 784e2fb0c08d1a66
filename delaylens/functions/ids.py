"""Binary packing of ID columns to reduce shuffle size.

IDs make up most of the shuffled data, and Spark's shuffle codec cannot compress random hex digits. An ID of 32
lowercase hex digits is therefore packed into 16 bytes; any other ID keeps its bytes and is padded to more than 16.
Packing preserves equality but not sort order.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.functions.names import named, quoted

ID_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
)

_PACK_SQL = (
    r"IF({0} RLIKE r'^[0-9a-f]{{32}}\z', unhex({0}), binary(concat({0}, space(17))))"
)
_UNPACK_SQL = (
    "IF(length({0}) = 16, lower(hex({0})), string(substring({0}, 1, length({0}) - 17)))"
)
# Stored in column metadata, which is preserved even when a join renames the column.
_PACKED_METADATA_KEY = "is_packed_id"


def packed(rows: DataFrame, except_for: str | None = None) -> DataFrame:
    """Pack string ID columns as binary. A join key must be packed on both sides of the join or on neither."""
    id_columns = [
        name
        for name, dtype in rows.dtypes
        if name in ID_COLUMNS and name != except_for and dtype == "string"
    ]
    return _convert_columns(rows, id_columns, _PACK_SQL, {_PACKED_METADATA_KEY: True})


def unpack_ids(rows: DataFrame, *columns: str) -> DataFrame:
    """Restore the given packed columns to their original strings. Defaults to all packed columns."""
    return _convert_columns(
        rows,
        columns
        or [
            field.name
            for field in rows.schema
            if _PACKED_METADATA_KEY in field.metadata
        ],
        _UNPACK_SQL,
        {},
    )


def repartition_by_id(rows: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition like ``unpack_ids(rows).repartition(num_partitions, key)``, but pack IDs for the shuffle."""
    rows = packed(rows)
    unpacked_key = (
        F.expr(_UNPACK_SQL.format(quoted(key)))
        if _PACKED_METADATA_KEY in rows.schema[key].metadata
        else named(key)
    )
    return unpack_ids(rows.repartition(num_partitions, unpacked_key))


def _convert_columns(
    rows: DataFrame, columns: Collection[str], template: str, metadata: dict
) -> DataFrame:
    converted = {
        name: F.expr(template.format(quoted(name))).alias(name, metadata=metadata)
        for name in columns
    }
    return (
        rows.select(*(converted.get(name, named(name)) for name in rows.columns))
        if columns
        else rows
    )
