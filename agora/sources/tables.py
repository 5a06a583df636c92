"""The marketplace extracts: declared schemas and loading.

Each extract is one Parquet table named as below under a root folder.  Reads
always pass the declared schema, so a changed column type fails at once
instead of flowing into the analyses, and Parquet column pruning and filter
pushdown work as usual.  Money columns are converted to exact
``decimal(12,2)`` by :func:`with_money`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from agora.functions.numbers import money

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _L),
        ("customer_id", _L),
        ("order_status", _S),
        ("order_purchase_timestamp", _S),
        ("order_approved_at", _S),
        ("order_delivered_carrier_date", _S),
        ("order_delivered_customer_date", _S),
        ("order_estimated_delivery_date", _S),
    ),
    "shop_customers": _schema(
        ("customer_id", _L),
        ("customer_unique_id", _L),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "order_items": _schema(
        ("order_id", _L),
        ("order_item_id", _I),
        ("product_id", _L),
        ("seller_id", _L),
        ("shipping_limit_date", _S),
        ("price", _D),
        ("freight_value", _D),
    ),
    "order_payments": _schema(
        ("order_id", _L),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _D),
    ),
    "order_reviews": _schema(
        ("review_id", _L),
        ("order_id", _L),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _S),
        ("review_answer_timestamp", _S),
    ),
    "products": _schema(
        ("product_id", _L),
        ("product_category_name", _S),
        ("product_name_lenght", _I),
        ("product_description_lenght", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "sellers": _schema(
        ("seller_id", _L),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "category_translation": _schema(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    "geolocation": _schema(
        ("geolocation_id", _L),
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
    ),
}

# Columns holding money as DOUBLE whole cents in the extracts.
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_items": ("price", "freight_value"),
    "order_payments": ("payment_value",),
}

# Columns holding date texts.
DATE_COLUMNS: dict[str, tuple[str, ...]] = {
    "shop_orders": (
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": ("shipping_limit_date",),
    "order_reviews": ("review_creation_date", "review_answer_timestamp"),
}


def table_path(root: str, name: str) -> str:
    """Location of extract ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read extract ``name`` from ``root`` with its declared schema, values as stored."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def with_money(df: DataFrame, name: str) -> DataFrame:
    """Turn the money columns of table ``name`` into exact ``decimal(12,2)``."""
    cols = MONEY_COLUMNS.get(name, ())
    if not cols:
        return df
    return df.withColumns({c: money(df[c]) for c in cols})


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read extract ``name`` with its schema and exact money columns."""
    return with_money(read_table(spark, root, name), name)


class Tables:
    """Lazily loaded extracts under one root; ``tables.shop_orders`` reads on first use.

    ``files`` pins each table to an explicit list of files (a snapshot), so
    every analysis of a run reads the same input even if new files land.
    """

    def __init__(self, spark: SparkSession, root: str, files: dict[str, list[str]] | None = None):
        self._spark = spark
        self._root = root
        self._files = files
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if self._files is None:
                self._cache[name] = load_table(self._spark, self._root, name)
            else:
                reader, top = self._spark.read.schema(SCHEMAS[name]), f"/{name}.parquet/"
                partitioned = next((f for f in self._files[name] if "=" in f.partition(top)[2]), None)
                if partitioned:  # else a column told by its folder would be missing
                    reader = reader.option("basePath", partitioned.partition(top)[0] + top)
                raw = reader.parquet(*self._files[name])
                self._cache[name] = with_money(raw, name)
        return self._cache[name]
