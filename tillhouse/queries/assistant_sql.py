"""DuckDB reference queries for the :mod:`tillhouse.queries.assistant` steps that run before chunking."""

DENORMALIZED_SALES = """
    SELECT fact_sk, star_fact.order_id, star_order.order_date, region, category, sub_category,
        sales, profit, quantity, discount, ship_mode, segment
    FROM star_fact
    JOIN star_order USING (order_sk)
    JOIN star_customer USING (customer_sk)
    JOIN star_product USING (product_sk)
    JOIN star_region USING (region_sk)"""

SALE_DOCUMENTS = f"""
    SELECT fact_sk AS doc_id, printf(
        'Order %s placed on %s in region %s under category %s (%s). '
        || 'Sales amount: %s, Profit: %s, Quantity: %s, Discount: %s. Shipped via %s to a %s customer.',
        *COLUMNS(* EXCLUDE (fact_sk))
    ) AS text
    FROM (SELECT fact_sk, coalesce(COLUMNS(* EXCLUDE (fact_sk))::VARCHAR, 'None') FROM ({DENORMALIZED_SALES}))"""
