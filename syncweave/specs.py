"""Declared schemas and table specs.

A synced table is keyed by one text column, ends with four row-metadata
columns, and may have a unique column and foreign keys.  Every operator is
driven by these specs, so it works on any of the five tables alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TS = T.TimestampType()
STR = T.StringType()
INT = T.IntegerType()
LONG = T.LongType()
MONEY10 = T.DecimalType(10, 2)
MONEY12 = T.DecimalType(12, 2)

# Replica names in their fixed order; the rank decides batch order.
DEFAULT_REPLICAS = ("mysql", "postgres", "mssql")
CONTROL_REPLICA = "postgres"
# Aliases accepted wherever a replica is named (compared after trim and lower case).
REPLICA_ALIASES = {"pg": "postgres", "sqlserver": "mssql"}

# Password-hash prefixes that count as hashed (case-sensitive, after trimming).
HASH_PREFIXES = ("$2a$", "$2b$", "$2y$", "$2x$", "$bcrypt", "$argon2", "pbkdf2:")


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    nullable: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A synced table: ``name`` is its name in logs and conflicts, ``snapshot``
    the stored table holding one row per replica and key."""

    name: str
    snapshot: str
    key: str
    business: tuple[Column, ...]
    parents: tuple[tuple[str, str], ...] = ()
    unique: str | None = None
    min_len: tuple[tuple[str, int], ...] = ()
    non_negative: tuple[str, ...] = ()
    defaults: tuple[tuple[str, object], ...] = ()

    @property
    def columns(self) -> tuple[Column, ...]:
        return self.business + META

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def business_names(self) -> list[str]:
        return [c.name for c in self.business]

    @property
    def value_names(self) -> list[str]:
        """Business columns other than the key (the ones drift checks compare)."""
        return [c.name for c in self.business if c.name != self.key]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def row_type(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def snapshot_type(self) -> T.StructType:
        return T.StructType([T.StructField("replica", STR, False)] + list(self.row_type().fields))


META = (
    Column("created_at", TS),
    Column("updated_at", TS),
    Column("updated_by_db", STR, max_len=16),
    Column("row_version", INT),
)

USERS = TableSpec(
    name="users",
    snapshot="users",
    key="user_id",
    business=(
        Column("user_id", STR, max_len=36),
        Column("username", STR, max_len=64),
        Column("password_hash", STR, max_len=255),
        Column("role", STR, max_len=20),
    ),
    unique="username",
    min_len=(("username", 3),),
    defaults=(("role", "normal"),),
)

CUSTOMERS = TableSpec(
    name="customers",
    snapshot="customers",
    key="customer_id",
    business=(
        Column("customer_id", STR, max_len=36),
        Column("customer_name", STR, max_len=100),
        Column("email", STR, nullable=True, max_len=100),
        Column("phone", STR, nullable=True, max_len=20),
    ),
)

PRODUCTS = TableSpec(
    name="products",
    snapshot="products",
    key="product_id",
    business=(
        Column("product_id", STR, max_len=36),
        Column("product_name", STR, max_len=128),
        Column("price", MONEY10),
        Column("stock", INT),
    ),
    min_len=(("product_name", 1),),
    non_negative=("price", "stock"),
)

ORDERS = TableSpec(
    name="orders",
    snapshot="shop_orders",
    key="order_id",
    business=(
        Column("order_id", STR, max_len=36),
        Column("customer_id", STR, max_len=36),
        Column("order_date", TS),
        Column("total_amount", MONEY12),
        Column("status", STR, max_len=32),
    ),
    parents=(("customer_id", "customers"),),
    defaults=(("total_amount", "0.00"), ("status", "CREATED")),
)

ORDER_ITEMS = TableSpec(
    name="order_items",
    snapshot="order_items",
    key="item_id",
    business=(
        Column("item_id", STR, max_len=36),
        Column("order_id", STR, max_len=36),
        Column("product_id", STR, max_len=36),
        Column("quantity", INT),
        Column("price", MONEY10),
    ),
    parents=(("order_id", "orders"), ("product_id", "products")),
)

# Parents before children: the order for imports and migrations.
SYNCED: tuple[TableSpec, ...] = (USERS, CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
BY_NAME = {s.name: s for s in SYNCED}
SYNCED_NAMES = tuple(s.name for s in SYNCED)


def spec(name: str) -> TableSpec:
    """Look a synced table up by its log name (``orders``) or snapshot name (``shop_orders``)."""
    for s in SYNCED:
        if name in (s.name, s.snapshot):
            return s
    raise KeyError(f"not a synced table: {name}")


CHANGE_LOG = T.StructType(
    [
        T.StructField("change_id", LONG),
        T.StructField("table_name", STR),
        T.StructField("pk_value", STR),
        T.StructField("op_type", STR),
        T.StructField("row_data", STR),
        T.StructField("source_db", STR),
        T.StructField("created_at", TS),
        T.StructField("processed", INT),
        T.StructField("processed_at", TS),
        T.StructField("error", STR),
    ]
)

CONFLICTS = T.StructType(
    [
        T.StructField("conflict_id", LONG),
        T.StructField("table_name", STR),
        T.StructField("pk_value", STR),
        T.StructField("source_db", STR),
        T.StructField("target_db", STR),
        T.StructField("source_row_data", STR),
        T.StructField("target_row_data", STR),
        T.StructField("status", STR),
        T.StructField("created_at", TS),
        T.StructField("resolved_at", TS),
        T.StructField("resolved_by", STR),
        T.StructField("winner_db", STR),
    ]
)

DECISIONS = T.StructType(
    [
        T.StructField("decision_seq", LONG),
        T.StructField("conflict_id", LONG),
        T.StructField("winner_db", STR),
        T.StructField("row_override", STR),
        T.StructField("resolved_by", STR),
        T.StructField("resolved_at", TS),
    ]
)

PRODUCT_WRITES = T.StructType(
    [
        T.StructField("write_seq", LONG),
        T.StructField("replica", STR),
        T.StructField("product_id", STR),
        T.StructField("product_name", STR),
        T.StructField("price", MONEY10),
        T.StructField("stock", INT),
    ]
)

DUMP_FILES = T.StructType(
    [
        T.StructField("file_id", LONG),
        T.StructField("file_name", STR),
        T.StructField("content", STR),
    ]
)

REPLICAS = T.StructType([T.StructField("replica", STR), T.StructField("rank", INT)])

# Stored tables other than the snapshots, by file name.
LOG_TABLES = {
    "change_log": CHANGE_LOG,
    "conflicts": CONFLICTS,
    "decisions": DECISIONS,
    "product_writes": PRODUCT_WRITES,
    "dump_files": DUMP_FILES,
    "replicas": REPLICAS,
}


def declared_schema(table: str) -> T.StructType:
    if table in LOG_TABLES:
        return LOG_TABLES[table]
    return spec(table).snapshot_type()
