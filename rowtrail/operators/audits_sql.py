"""Reference SQL (DuckDB dialect) for the source audits, used to test them."""

DUPLICATE_ORDER_AUDIT_SQL = """
SELECT order_id, count(*) AS copies FROM shop_orders GROUP BY order_id HAVING count(*) > 1
"""

PROMOTION_OVERLAP_AUDIT_SQL = """
SELECT customer_id, count(*) AS promos FROM promotions GROUP BY customer_id HAVING count(*) > 1
"""
