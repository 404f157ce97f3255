"""Product conversion and affinity queries."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.analytics import affinity, products
from clickloom.queries import sql
from clickloom.sources.tables import activity_events, product_lines


def product_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute view-to-cart, view-to-purchase and visitor-to-buyer conversion rates per product."""
    return products.compute_conversion_rates(activity_events(spark, data_dir))


PRODUCT_CONVERSION_RATES_SQL = f"""
    SELECT product, {sql.COUNTS_SQL}, {sql.UNIQUE_VISITORS},
           count(DISTINCT visitor) FILTER (action = 'purchase') AS buyers,
           add_to_cart_count / nullif(page_view_count, 0) AS cart_rate,
           purchase_count / nullif(page_view_count, 0) AS purchase_rate,
           buyers / nullif(unique_visitors, 0) AS buyer_share
    FROM activity_events WHERE product IS NOT NULL GROUP BY product
"""


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors at each stage of the view, add-to-cart and purchase funnel per product."""
    return products.compute_funnel(activity_events(spark, data_dir))


PRODUCT_FUNNEL_SQL = f"""
    WITH {sql.VISITOR_EVENTS}, viewed AS (
        SELECT visitor, product, min(ts_ms) AS view_ms FROM events
        WHERE action = 'page_view' AND product IS NOT NULL GROUP BY ALL
    ), carted AS (
        SELECT visitor, product, min(ts_ms) AS cart_ms
        FROM events JOIN viewed USING (visitor, product)
        WHERE action = 'add_to_cart' AND ts_ms >= view_ms GROUP BY ALL
    ), bought AS (
        SELECT visitor, product, min(ts_ms) AS buy_ms
        FROM events JOIN carted USING (visitor, product)
        WHERE action = 'purchase' AND ts_ms >= cart_ms GROUP BY ALL
    )
    SELECT product, count(view_ms) AS viewed, count(cart_ms) AS carted, count(buy_ms) AS bought,
           avg(buy_ms - view_ms) AS mean_ms_to_buy
    FROM viewed LEFT JOIN carted USING (visitor, product) LEFT JOIN bought USING (visitor, product)
    GROUP BY product
"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find add-to-cart events with no matching purchase in the next 24 hours."""
    return products.abandoned_carts(activity_events(spark, data_dir))


ABANDONED_CARTS_SQL = f"""
    WITH {sql.VISITOR_EVENTS}, kept AS (SELECT * FROM events WHERE product IS NOT NULL)
    SELECT event_id, visitor, product, ts_ms AS cart_ms,
           if(ts_ms + 86400000 > (SELECT max(ts_ms) FROM kept), 'open', 'abandoned') AS status
    FROM kept c
    WHERE action = 'add_to_cart' AND NOT EXISTS (
        SELECT 1 FROM kept p
        WHERE p.action = 'purchase' AND p.visitor = c.visitor AND p.product = c.product
          AND p.ts_ms BETWEEN c.ts_ms AND c.ts_ms + 86400000)
"""


def brand_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily action counts and unique visitors per brand in the product catalog."""
    return products.aggregate_brand_activity(
        activity_events(spark, data_dir), product_lines(spark, data_dir)
    )


BRAND_ACTIVITY_SQL = f"""
    WITH {sql.DATED_EVENTS}
    SELECT CASE WHEN product IN (SELECT line FROM product_lines)
                THEN split_part(product, ',', 1) END AS brand,
           day, {sql.COUNTS_SQL}, count(DISTINCT product) AS products, {sql.UNIQUE_VISITORS}
    FROM dated WHERE product IS NOT NULL GROUP BY ALL
"""


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalog with events to identify unvisited, unlisted and duplicate products."""
    events = activity_events(spark, data_dir)
    return products.catalog_coverage(events, product_lines(spark, data_dir))


CATALOG_COVERAGE_SQL = """
    SELECT product, coalesce(entries, 0) AS list_entries, coalesce(events, 0) AS event_count,
           last_ts_ms,
           CASE WHEN entries IS NULL THEN 'unlisted' WHEN events IS NULL THEN 'unvisited'
                ELSE 'active' END AS status
    FROM (SELECT line AS product, count(*) AS entries FROM product_lines GROUP BY ALL)
    FULL JOIN (SELECT product, count(*) AS events, max(ts_ms) AS last_ts_ms FROM activity_events
               WHERE product IS NOT NULL GROUP BY ALL) USING (product)
"""


def _shared_visitors_sql(actions: str) -> str:
    return f"""
    members AS (
        SELECT DISTINCT visitor, product FROM activity_events
        WHERE action IN ({actions}) AND visitor IS NOT NULL AND product IS NOT NULL
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS audience FROM members
    ), pairs AS (
        SELECT a.product AS product_a, b.product AS product_b,
               a.audience AS audience_a, b.audience AS audience_b, count(*) AS shared
        FROM sized a JOIN sized b ON a.visitor = b.visitor AND a.product < b.product GROUP BY ALL
    )"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs with at least three buyers in common."""
    return affinity.find_copurchase_pairs(activity_events(spark, data_dir))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
    WITH {_shared_visitors_sql("'purchase'")}
    SELECT product_a, product_b, shared AS buyers,
           shared / audience_a AS confidence_a, shared / audience_b AS confidence_b,
           shared * (SELECT count(DISTINCT visitor) FROM members) / (audience_a * audience_b)
               AS lift
    FROM pairs WHERE shared >= 3
"""


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into connected components by overlap in visitors who cart or buy them."""
    return affinity.cluster_similar_products(activity_events(spark, data_dir))


PRODUCT_FAMILIES_SQL = f"""
    WITH RECURSIVE {_shared_visitors_sql("'purchase', 'add_to_cart'")}, links AS (
        SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
        FROM pairs WHERE shared >= 2 AND shared * 10 >= audience_a + audience_b - shared
    ), reaches AS (
        SELECT DISTINCT product, product AS relative FROM members
        UNION
        SELECT product, other FROM reaches JOIN links ON relative = one
    )
    SELECT product, min(relative) AS family, count(*) AS family_size FROM reaches GROUP BY product
"""


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the product-to-product navigation graph."""
    return affinity.product_rank(activity_events(spark, data_dir))
