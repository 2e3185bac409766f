"""Revenue, product and customer reports."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans import cleaning, customers, products, sales
from orderlens.sources.datasets import read_table


def sales_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue, order count, average order value and customer count."""
    return sales.compute_kpis(_read_published_orders(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per month."""
    return sales.monthly_revenue(_read_published_orders(spark, data_dir))


def staged_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue directly from staging to preview the result of publishing."""
    latest_df = cleaning.latest_versions(read_table(spark, data_dir, "raw_orders"))
    return sales.monthly_revenue(
        cleaning.clean_columns(latest_df, ["order_date", "total_price"])
    )


def revenue_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month revenue change and flag peak months."""
    return sales.find_revenue_peaks(_read_published_orders(spark, data_dir))


def rolling_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue, plus revenue and active customers over a trailing 30-day window."""
    return customers.compute_rolling_sales(_read_published_orders(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by revenue."""
    return sales.compute_revenue_by_category(_read_published_orders(spark, data_dir))


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue share of the top categories."""
    return sales.compute_category_concentration(_read_published_orders(spark, data_dir))


def refunds_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales and refunds per category."""
    return sales.compute_refunds_by_category(_read_published_orders(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, orders and customers per known city, grouping unmapped cities together."""
    city_zips_df = read_table(spark, data_dir, "city_zip_mapping")
    return sales.compute_revenue_by_city(
        _read_published_orders(spark, data_dir), city_zips_df
    )


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of orders in each status."""
    return sales.status_distribution(_read_published_orders(spark, data_dir))


def fulfilment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of orders that were delivered."""
    return sales.compute_fulfilment_rate(_read_published_orders(spark, data_dir))


def shipping_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from order to shipment per month and category."""
    return sales.compute_shipping_delays(_read_published_orders(spark, data_dir))


def payment_method_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order count, revenue and share of orders per payment method."""
    return sales.summarize_payment_methods(_read_published_orders(spark, data_dir))


def digital_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare orders paid digitally with orders paid in cash."""
    return sales.summarize_payment_channels(_read_published_orders(spark, data_dir))


def discount_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, customers and order value per discount code."""
    return sales.discount_code_usage(_read_published_orders(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products by revenue."""
    return products.get_top_products(_read_published_orders(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling products per category and month."""
    return products.get_top_products_by_category(
        _read_published_orders(spark, data_dir)
    )


def customer_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, customers, new customers and order value per month."""
    return customers.compute_order_trend(_read_published_orders(spark, data_dir))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's orders, spend and longest gap between orders."""
    return customers.compute_customer_activity(_read_published_orders(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return customers.compute_cohort_retention(_read_published_orders(spark, data_dir))


def _read_published_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_orders")
