"""The shop's raw tables: names, declared schemas and readers.

Raw exports land as one Parquet dataset per table under a data directory.
Readers never list columns up front: Catalyst prunes the scan to the columns a
query touches, and filters on bare columns are pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwheel.sources.csv import read_csv_by_header

CUSTOMERS = "shop_customers"
ORDERS = "shop_orders"
ORDER_ITEMS = "order_items"
PRODUCTS = "products"
SESSIONS = "web_sessions"
EVENTS = "web_events"
SHIPMENTS = "shipments"
INVENTORY = "inventory"
SUPPORT_TICKETS = "support_tickets"

# Declared column types of the two tables checked by the schema check.
EXPECTED_CUSTOMERS = {
    "customer_id": "bigint",
    "name": "string",
    "email": "string",
    "country": "string",
    "age": "bigint",
    "signup_date": "string",
    "marketing_opt_in": "boolean",
}
EXPECTED_ORDERS = {
    "order_id": "bigint",
    "customer_id": "bigint",
    "order_time": "string",
    "payment_method": "string",
    "discount_pct": "bigint",
    "subtotal_usd": "double",
    "total_usd": "double",
    "country": "string",
    "device": "string",
    "source": "string",
}

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def schema_of(columns: str) -> T.StructType:
    """A nullable schema from ``"name type, name type"`` text (no session needed)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw schemas of the six tables that feed the daily batch, as delivered.
RAW_SCHEMAS: dict[str, T.StructType] = {
    CUSTOMERS: schema_of(
        "customer_id bigint, name string, email string, country string, age bigint, "
        "signup_date string, marketing_opt_in boolean, ingestion_timestamp timestamp_ntz"
    ),
    ORDERS: schema_of(
        "order_id bigint, customer_id bigint, order_time string, payment_method string, "
        "discount_pct bigint, subtotal_usd double, total_usd double, country string, "
        "device string, source string, ingestion_timestamp timestamp_ntz"
    ),
    ORDER_ITEMS: schema_of(
        "order_id bigint, product_id bigint, quantity bigint, unit_price_usd double, "
        "ingestion_timestamp timestamp_ntz"
    ),
    PRODUCTS: schema_of(
        "product_id bigint, name string, category string, price_usd double, cost_usd double, "
        "ingestion_timestamp timestamp_ntz"
    ),
    EVENTS: schema_of(
        "event_id bigint, session_id bigint, timestamp string, event_type string, product_id bigint"
    ),
    SESSIONS: schema_of("session_id bigint, device string"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class ShopTables:
    """Lazy accessors for the shop's raw tables under one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def order_items(self) -> DataFrame:
        return self.read(ORDER_ITEMS)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def sessions(self) -> DataFrame:
        return self.read(SESSIONS)

    @property
    def events(self) -> DataFrame:
        return self.read(EVENTS)

    @property
    def shipments(self) -> DataFrame:
        return self.read(SHIPMENTS)

    @property
    def inventory(self) -> DataFrame:
        return self.read(INVENTORY)

    @property
    def support_tickets(self) -> DataFrame:
        return self.read(SUPPORT_TICKETS)


class CsvShopTables(ShopTables):
    """The same tables read from headered CSV, each a file or folder ``<data_dir>/<name>``.

    Columns are found by name and columns beyond the raw schema are left out.
    Without ``multiline``, large files are split among tasks but no field may
    hold a line break.
    """

    def __init__(self, spark: SparkSession, data_dir: str, multiline: bool = True):
        super().__init__(spark, data_dir)
        self.multiline = multiline

    def read(self, name: str) -> DataFrame:
        schema, path = RAW_SCHEMAS[name], f"{self.data_dir.rstrip('/')}/{name}"
        return read_csv_by_header(self.spark, path, schema, multiline=self.multiline).select(*schema.fieldNames())
