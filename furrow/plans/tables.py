"""Jobs over the order, customer, event and page tables: relational helpers, reports and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.columns import long_form
from furrow.operators import charts, profile, relational
from furrow.sources.tables import read_table


def column_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of customer keys that occur among the orders' customer keys."""
    return relational.containment(read_table(spark, data_dir, "orders"), "o_custkey",
                                  read_table(spark, data_dir, "customer"), "c_custkey", null_matches=True)


CUSTOMER_KEYS_IN_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT c_custkey v FROM customer), l AS (SELECT DISTINCT o_custkey w FROM orders)
SELECT CASE WHEN count(*) > 0 THEN 100.0 * count(l.w) / count(*) END AS containment_pct
FROM r LEFT JOIN l ON r.v IS NOT DISTINCT FROM l.w
"""


def join_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten same-typed column pairs of orders and customer whose values overlap most."""
    return relational.join_key_candidates(read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "customer"), 10)


def melt_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer cell keyed by customer key and column name."""
    return relational.melt(read_table(spark, data_dir, "customer"), ["c_custkey"])


CUSTOMER_CELLS_SQL = """
SELECT c_custkey, column_name, value
FROM (SELECT c_custkey, c_name::VARCHAR c_name, c_nationkey::VARCHAR c_nationkey, c_acctbal::VARCHAR c_acctbal,
             c_mktsegment::VARCHAR c_mktsegment FROM customer)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (c_name, c_nationkey, c_acctbal, c_mktsegment))
"""


def relative_time_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the last seven days before a fixed reference time, as the steps now-7d .. now."""
    events = read_table(spark, data_dir, "events")
    now = events.agg(F.max("ts")).first()[0]
    return relational.relative_time_filter(events, "ts", "now-7d", "now+1h", str(now))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """House text columns with nulls filled by each column's most frequent value."""
    homes = read_table(spark, data_dir, "homes")
    cols = ["ms_zoning", "neighborhood", "bldg_type", "kitchen_qual", "sale_condition"]
    return relational.fill_missing(homes, cols).select("id", *cols)


def fill_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """House table with text nulls filled by 'None', then rows that lack a number dropped."""
    homes = read_table(spark, data_dir, "homes")
    return relational.fill_by_type(homes, "None").na.drop("any")


def project_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line items with integer and decimal measures widened to double for imputation."""
    items = read_table(spark, data_dir, "lineitem")
    return relational.widen_numbers(items.select("l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_shipdate"))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event property JSON parsed with a declared schema into typed columns."""
    events = read_table(spark, data_dir, "events")
    return events.select("event_id", "event_type", F.from_json("props", "k bigint").alias("p")).select(
        "event_id", "event_type", F.col("p.k").alias("k"))


def preview_result(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """The first 100 orders by key as JSON lines, nulls shown as 'null' text and dots in names as '_'."""
    orders = read_table(spark, data_dir, "orders")
    renamed = orders.toDF(*[c.replace(".", "_") for c in orders.columns])
    first = renamed.orderBy("o_orderkey").limit(rows)
    as_text = first.select(*[F.coalesce(F.col(c).cast("string"), F.lit("null")).alias(c) for c in renamed.columns])
    return as_text.select(F.to_json(F.struct(*as_text.columns)).alias("json"))


def profile_url_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten values of each URL part (scheme, host, path, query, fragment) of the page table; malformed urls count as null."""
    pages = read_table(spark, data_dir, "pages")
    parts = {p.lower(): F.try_parse_url(F.col("url"), F.lit(p)) for p in ["PROTOCOL", "HOST", "PATH", "QUERY", "REF"]}
    return profile.profile_categorical(pages.select(*[v.alias(k) for k, v in parts.items()]), top=10)


def box_plot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of every line-item measure from element-valued quartiles."""
    items = read_table(spark, data_dir, "lineitem")
    cols = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    return charts.box_plot(long_form(items, cols), "column_name", "value", kind="lower")
