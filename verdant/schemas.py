"""Declared schemas of the warehouse tables, the fact tables and the raw inputs.

A :class:`TableSpec` holds what loading a landed file needs: the typed schema (columns bind
by position), the field whose calendar month partitions the table, and the load mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOAD_MODES = ("append", "truncate", "upsert")

# Column holding the month partition of a warehouse table (first day of the month).
PARTITION_COLUMN = "partition_month"
# Column holding the day partition of tables partitioned by day.
DAY_PARTITION_COLUMN = "partition_day"


_TYPES = {
    "STRING": StringType(),
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def ddl(text: str) -> StructType:
    """A flat StructType from ``name TYPE [NOT NULL], ...`` (the scalar types used here)."""
    fields = []
    for part in text.split(","):
        words = part.split()
        fields.append(StructField(words[0], _TYPES[words[1].upper()], len(words) < 4))
    return StructType(fields)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    partition_field: str | None
    load_mode: str
    keys: tuple[str, ...] = ()
    partition_unit: str = "month"

    @property
    def partition_column(self) -> str | None:
        """Name of the derived partition column (month or day of the partition field)."""
        if not self.partition_field:
            return None
        return PARTITION_COLUMN if self.partition_unit == "month" else DAY_PARTITION_COLUMN

    @property
    def key_column(self) -> str | None:
        """The entity key (``<table>_id``); event tables have none."""
        key = f"{self.name}_id"
        return key if key in self.schema.fieldNames() else None

    @property
    def merge_keys(self) -> list[str]:
        """Upsert keys: the declared keys, else the entity key plus the partition field."""
        if self.keys:
            return list(self.keys)
        keys = [self.key_column] if self.key_column else []
        if self.partition_field and self.partition_field not in keys:
            keys.append(self.partition_field)
        return keys


_ENTITY_HEAD = "{t}_id STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ"


def _entity(name: str, rest: str, partition_field: str | None = "created_at") -> TableSpec:
    return TableSpec(name, ddl(_ENTITY_HEAD.format(t=name) + ", " + rest), partition_field, "upsert")


# The warehouse tables a landed file can load into, in CSV column order.
WAREHOUSE_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _entity("admins", "name STRING, username STRING, email STRING, password STRING", None),
        _entity(
            "challenge_confirmations",
            "challenge_id STRING, user_id STRING, description STRING, date_upload TIMESTAMP_NTZ, status STRING",
        ),
        _entity("challenge_impact_categories", "challenge_id STRING, impact_category_id STRING"),
        _entity("challenge_logs", "user_id STRING, challenge_id STRING, status STRING"),
        _entity(
            "challenges",
            "title STRING, difficulty STRING, description STRING, exp BIGINT, coin BIGINT, image_url STRING, "
            "date_start TIMESTAMP_NTZ, date_end TIMESTAMP_NTZ",
        ),
        _entity(
            "impact_categories",
            "name STRING, impact_point BIGINT, image_url STRING, description STRING, icon_url STRING",
            None,
        ),
        _entity("product_impact_categories", "product_id STRING, impact_category_id STRING"),
        _entity("products", "name STRING, description STRING, price DOUBLE, coin BIGINT, stock BIGINT"),
        _entity("transaction_items", "transaction_id STRING, product_id STRING, quantity BIGINT"),
        _entity(
            "transactions",
            "voucher_id STRING, user_id STRING, address STRING, total DOUBLE, status STRING, "
            "payment_method STRING, snap_url STRING, coin BIGINT",
        ),
        _entity(
            "users",
            "name STRING, email STRING, username STRING, password STRING, address STRING, gender STRING, "
            "phone STRING, coin BIGINT, exp BIGINT, avatar_url STRING, membership STRING",
        ),
        _entity(
            "vouchers",
            "name STRING, code STRING, discount STRING, description STRING, expired_at TIMESTAMP_NTZ",
        ),
        TableSpec(
            "transformed_open_category",
            ddl("timestamp TIMESTAMP_NTZ, user_id STRING, category STRING"),
            "timestamp",
            "append",
        ),
        TableSpec(
            "transformed_open_product",
            ddl("timestamp TIMESTAMP_NTZ, user_id STRING, product_id STRING"),
            "timestamp",
            "append",
        ),
        TableSpec(
            "transformed_search_product",
            ddl("timestamp TIMESTAMP_NTZ, user_id STRING, keyword STRING"),
            "timestamp",
            "append",
        ),
    ]
}

EVENT_TABLES = ("transformed_open_category", "transformed_open_product", "transformed_search_product")

CHALLENGE_FACT_SCHEMA = ddl(
    "challenge_id STRING NOT NULL, user_id STRING NOT NULL, impact_categories_id STRING NOT NULL, "
    "challenge_confirmations_status STRING, confirmation_upload_date TIMESTAMP_NTZ, challenge_name STRING, "
    "category_name STRING, impact_point BIGINT"
)

TRANSACTION_FACT_SCHEMA = ddl(
    "transactions_id STRING NOT NULL, users_id STRING NOT NULL, voucher_id STRING, product_id STRING NOT NULL, "
    "product_impact_categories_id STRING, price DOUBLE, quantity BIGINT, price_per_transaction_items DOUBLE"
)

# Raw application log entry, as exported from the log service.
LOG_ENTRY_SCHEMA = StructType(
    ddl("insert_id STRING, timestamp STRING, receive_timestamp STRING, severity STRING, log_name STRING").fields
    + [
        StructField("resource", ddl("type STRING, service_name STRING, revision_name STRING")),
        StructField("text_payload", StringType()),
    ]
)

# File notification from the landing store.
OBJECT_EVENT_SCHEMA = ddl(
    "event_id STRING, event_type STRING, bucket STRING, name STRING, content_type STRING, size BIGINT, "
    "generation BIGINT, metageneration BIGINT, time_created STRING, updated STRING"
)


def required_columns(schema: StructType) -> list[str]:
    """Columns declared NOT NULL."""
    return [f.name for f in schema.fields if not f.nullable]


def nullable(schema: StructType) -> StructType:
    """The same schema with every field nullable (how Parquet stores it)."""
    return StructType([f.__class__(f.name, f.dataType, True, f.metadata) for f in schema.fields])
