"""Expose the stored model and the reporting views by name for ad-hoc SQL.

The names are SQL texts, not stored plans: each query looks up which parts of a
table are current and reads only those. So a name registered once follows every
later build, refresh and validation of the warehouse, whichever session runs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.warehouse import Warehouse

TABLES = ("fact_transaction", "dim_date", "dim_account", "dim_merchant", "dq_exceptions")

# The reporting views drop the rows that their joins can't resolve, unlike the measures.
VIEWS = {
    "vw_daily_spend": """
        SELECT date, year, month, region, category, count(*) AS txn_count,
               CAST(sum(signed_amount) AS DECIMAL(28, 2)) AS net_amount,
               CAST(sum(if(is_refund, amount, 0)) AS DECIMAL(28, 2)) AS refund_amount
        FROM fact_transaction JOIN dim_date USING (date_key)
        JOIN dim_account USING (account_key) JOIN dim_merchant USING (merchant_key)
        GROUP BY date, year, month, region, category
    """,
    "vw_monthly_kpi": """
        SELECT year, month, month_name, count(*) AS txn_count,
               CAST(sum(signed_amount) AS DECIMAL(28, 2)) AS net_revenue,
               try_divide(CAST(sum(amount) AS DOUBLE), count(amount)) AS avg_ticket,
               count_if(is_refund) / count(*) AS refund_rate
        FROM fact_transaction JOIN dim_date USING (date_key)
        GROUP BY year, month, month_name
    """,
    "vw_dq_exceptions": """
        SELECT rule, severity, count(*) AS exception_count FROM dq_exceptions GROUP BY rule, severity
    """,
}


def register_names(warehouse: Warehouse) -> list[str]:
    """Register the five tables and three views in this session and return their names."""
    texts = {name: warehouse.select_current(name) for name in TABLES} | VIEWS
    for name, text in texts.items():
        warehouse.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {text}")
    return list(texts)


def register_reporting_views(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Register the names; return the rows a full read of each gives."""
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("name"), "row_count")
        for name in register_names(warehouse)
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
