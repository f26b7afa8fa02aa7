"""Product catalog, sales and pricing analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.numbers import count_and_spend, sum_or_zero, sum_columns
from tillworks.operators.joins import Lookup
from tillworks.operators.ranking import top_overall, with_totals_before

PRODUCT = ["category", "product_name"]


def summarize_catalog(catalog: DataFrame) -> DataFrame:
    """Return one row per category and product name, with its entry count, price range and the name's category count."""
    products = catalog.groupBy(*PRODUCT).agg(
        F.min("product_code").alias("product_code"),
        F.count("*").alias("entry_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return products.withColumn(
        "category_count", F.count("*").over(Window.partitionBy("product_name"))
    )


class ProductIds:
    """Order-preserving surrogate keys that replace catalog product names in large shuffles."""

    def __init__(self, catalog: DataFrame):
        names = catalog.groupBy("product_name").agg(
            F.min("category").alias("first_category")
        )
        self.products = Lookup.of(
            names.orderBy("product_name").withColumn(
                "product", F.monotonically_increasing_id()
            )
        )

    def encode(self, purchases: DataFrame) -> DataFrame:
        """Replace ``product_name`` with its ``product`` ID, dropping purchases whose name is not in the catalog."""
        return self.products.join_to(purchases, ["product_name"]).drop(
            "product_name", "first_category"
        )

    def decode(self, df: DataFrame, id_col: str, name_col: str) -> DataFrame:
        """Look up the product IDs in ``id_col`` and add their names as ``name_col``."""
        keyed = df.select(F.struct("*").alias("row"), F.col(id_col).alias("product"))
        return self.products.join_to(keyed, ["product"]).select(
            "row.*", F.col("product_name").alias(name_col)
        )


def best_sellers(purchases: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequently purchased products across all categories."""
    totals = purchases.groupBy(*PRODUCT).agg(*count_and_spend())
    return top_overall(totals, [F.desc("purchase_count"), *PRODUCT], limit).select(
        "place", *totals.columns
    )


def abc_classes(
    purchases: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative revenue share of higher-ranked products."""
    revenues = purchases.filter(
        F.col("product_name").isNotNull() & (F.col("price") > 0)
    )
    revenues = revenues.groupBy("product_name").agg(F.sum("price").alias("revenue"))
    revenue = F.col("revenue")
    revenue_ahead = F.col("revenue_ahead")
    ranked = with_totals_before(
        revenues,
        [],
        [revenue.desc(), "product_name"],
        ahead=F.lit(1),
        revenue_ahead=revenue,
    )
    total = F.col("total")
    abc_class = (
        F.when(revenue_ahead * 100 < total * a_percent, "A")
        .when(revenue_ahead * 100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn(
        "total", ranked.select(F.max(revenue_ahead + revenue)).scalar()
    ).select(
        "product_name",
        "revenue",
        (F.col("ahead") + 1).alias("place"),
        ((revenue_ahead + revenue) / total).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def reconcile_with_catalog(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare purchase prices with the lowest list price for every listed or sold product."""
    list_prices = Lookup.of(
        catalog.groupBy(*PRODUCT).agg(F.min("price").alias("list_price"))
    )
    sales = list_prices.join_to(
        purchases.select(*PRODUCT, "price", F.lit(True).alias("is_sale")),
        PRODUCT,
        "left",
    )
    price_diff = F.col("price").cast("double") - F.col("list_price").cast("double")
    status = (
        F.when(F.col("list_price").isNull(), "unlisted")
        .when(F.count("is_sale") == 0, "unsold")
        .otherwise("sold")
    )
    aggregates = {
        "purchase_count": F.count("is_sale"),
        "below_list": F.count_if(price_diff < 0),
        "above_list": F.count_if(price_diff > 0),
        "price_gap": sum_or_zero(price_diff),
    }
    return (
        sales.unionByName(list_prices.rows, allowMissingColumns=True)
        .groupBy(*PRODUCT, "list_price")
        .agg(
            status.alias("status"),
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        .select(*PRODUCT, "status", "list_price", *aggregates)
    )


def compute_modal_prices(purchases: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the most frequent positive ``price`` (the lowest on ties) and the ``purchase_count`` per key."""
    per_price = (
        purchases.filter(F.col("price") > 0)
        .groupBy(*keys, "price")
        .agg(F.count("*").alias("purchase_count"))
    )
    modal_price = F.min_by("price", F.struct(-F.col("purchase_count"), "price"))
    return per_price.groupBy(*per_price.columns[: len(keys)]).agg(
        modal_price.alias("price"), *sum_columns("purchase_count")
    )


def price_periods(purchases: DataFrame) -> DataFrame:
    """Group each product's consecutive sales days with the same modal price. Windows run on daily aggregates."""
    daily_prices = compute_modal_prices(
        purchases.filter(F.col("product_name").isNotNull()), "product_name", "dt"
    )
    product_window = Window.partitionBy("product_name")
    date_window = product_window.orderBy("dt")
    return (
        daily_prices.withColumn(
            "is_change", ~F.col("price").eqNullSafe(F.lag("price").over(date_window))
        )
        .withColumn(
            "first_dt", F.max(F.when(F.col("is_change"), F.col("dt"))).over(date_window)
        )
        .groupBy("product_name", "first_dt", "price")
        .agg(F.max("dt").alias("last_dt"), *sum_columns("purchase_count"))
        .withColumn(
            "next_dt", F.lead("first_dt").over(product_window.orderBy("first_dt"))
        )
        .select(
            "product_name", "first_dt", "last_dt", "next_dt", "price", "purchase_count"
        )
    )
