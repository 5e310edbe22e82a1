"""DuckDB SQL stating the expected results of the jobs.

Each job module states the expected result of a job as SQL over the raw
tables (registered as views under their table names); these fragments are
the common CTEs: snapshot 2 of each source, conformed relations and windows.
Tests run the SQL in DuckDB and compare it with the Spark job.
"""

SALES_COLS = ("sales_id, order_number, customer_id, product_id, store_id, sales_date, quantity, unit_price, "
              "discount_amount, source_updated_at")
CUSTOMER_COLS = "customer_id, customer_code, first_name, last_name, email, region_id, is_active, source_updated_at"
PRODUCT_COLS = "product_id, product_code, product_name, category, unit_price, is_active, source_updated_at"


def latest_then_upsert(name: str, source: str, updates: str, key: str, cols: str) -> str:
    """CTE ``name``: ``source`` with the latest version per key of ``updates`` upserted."""
    rest = [c.strip() for c in cols.split(",") if c.strip() not in (key, "source_updated_at")]
    order = ", ".join(["source_updated_at DESC NULLS LAST"] + [f"{c} DESC NULLS LAST" for c in rest])
    return f"""{name}_latest AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn FROM {updates}
  ) WHERE _rn = 1
),
{name} AS (
  SELECT {cols} FROM {source} s WHERE NOT EXISTS (SELECT 1 FROM {name}_latest u WHERE u.{key} = s.{key})
  UNION ALL
  SELECT {cols} FROM {name}_latest
)"""


SNAPSHOT2 = ",\n".join([
    latest_then_upsert("s2_sales", "sales_source", "sales_updates", "sales_id", SALES_COLS),
    latest_then_upsert("s2_customers_raw", "customer_source", "customer_updates", "customer_id", CUSTOMER_COLS),
    latest_then_upsert("s2_products_raw", "product_source", "product_updates", "product_id", PRODUCT_COLS),
])


def conformed_customers(name: str, raw: str) -> str:
    return f"""{name} AS (
  SELECT customer_id, customer_code, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
         lower(trim(email, ' ')) AS email, region_id, is_active, source_updated_at
  FROM {raw}
)"""


def conformed_products(name: str, raw: str) -> str:
    return f"""{name} AS (
  SELECT product_id, product_code, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
         unit_price, is_active, source_updated_at
  FROM {raw}
)"""


def status(name: str, sales: str, customers: str, products: str) -> str:
    return f"""{name} AS (
  SELECT s.sales_id, s.order_number, s.customer_id, s.product_id, s.store_id, s.sales_date, s.quantity,
         s.unit_price, s.discount_amount, s.source_updated_at,
         c.customer_code, c.first_name, c.last_name, c.email AS customer_email, c.region_id,
         c.is_active AS customer_is_active,
         c.customer_id IS NULL AS is_missing_customer,
         p.product_id IS NULL AS is_missing_product
  FROM {sales} s
  LEFT JOIN {customers} c ON s.customer_id = c.customer_id
  LEFT JOIN (SELECT product_id FROM {products}) p ON s.product_id = p.product_id
)"""


def amount(q: str = "quantity", p: str = "unit_price", d: str = "discount_amount") -> str:
    return f"CAST(CAST({q} AS DECIMAL(18,0)) * {p} - {d} AS DECIMAL(12,2))"


def customer_sales(name: str, status_rel: str, run_ts: str) -> str:
    return f"""{name} AS (
  SELECT sales_id, order_number, customer_id, first_name || ' ' || last_name AS customer_name, customer_email,
         region_id, sales_date, quantity, {amount()} AS sales_amount, source_updated_at,
         TIMESTAMPTZ '{run_ts}' AS loaded_at
  FROM {status_rel} WHERE NOT is_missing_customer
)"""


def product_sales(name: str, status_rel: str, products: str, run_ts: str) -> str:
    return f"""{name} AS (
  SELECT st.sales_id, st.order_number, st.product_id, p.product_name, p.category, st.store_id, st.sales_date,
         st.quantity, {amount('st.quantity', 'st.unit_price', 'st.discount_amount')} AS sales_amount,
         st.source_updated_at, TIMESTAMPTZ '{run_ts}' AS loaded_at
  FROM {status_rel} st JOIN {products} p ON st.product_id = p.product_id
  WHERE NOT st.is_missing_customer AND NOT st.is_missing_product
)"""


def parked(name: str, status_rel: str, flag: str, reason: str, run_ts: str) -> str:
    return f"""{name} AS (
  SELECT {SALES_COLS}, '{reason}' AS rejection_reason, TIMESTAMPTZ '{run_ts}' AS parked_at,
         false AS is_resolved, CAST(NULL AS TIMESTAMPTZ) AS resolved_at
  FROM {status_rel} WHERE {flag}
)"""


def parked_refresh(name: str, status_rel: str, previous: str, flag: str, reason: str, run_ts: str) -> str:
    return f"""{name} AS (
  SELECT st.sales_id, st.order_number, st.customer_id, st.product_id, st.store_id, st.sales_date, st.quantity,
         st.unit_price, st.discount_amount, st.source_updated_at, '{reason}' AS rejection_reason,
         coalesce(pv.parked_at, TIMESTAMPTZ '{run_ts}') AS parked_at,
         NOT st.{flag} AS is_resolved,
         CASE WHEN NOT st.{flag} THEN coalesce(pv.resolved_at, TIMESTAMPTZ '{run_ts}') END AS resolved_at
  FROM {status_rel} st LEFT JOIN {previous} pv ON st.sales_id = pv.sales_id
  WHERE st.{flag} OR pv.sales_id IS NOT NULL
  UNION ALL
  SELECT * FROM {previous} pv WHERE NOT EXISTS (SELECT 1 FROM {status_rel} st WHERE st.sales_id = pv.sales_id)
)"""


def summary_customers(name: str, cs: str, run_ts: str) -> str:
    return f"""{name} AS (
  SELECT customer_id, max(customer_name) AS customer_name, max(customer_email) AS customer_email,
         max(region_id) AS region_id, count(DISTINCT sales_id) AS total_orders,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(sales_amount) AS DECIMAL(14,2)) AS total_sales_amount,
         min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date,
         TIMESTAMPTZ '{run_ts}' AS updated_at
  FROM {cs} GROUP BY customer_id
)"""


def summary_products(name: str, ps: str, run_ts: str) -> str:
    return f"""{name} AS (
  SELECT product_id, max(product_name) AS product_name, max(category) AS category,
         count(DISTINCT sales_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity,
         CAST(sum(sales_amount) AS DECIMAL(14,2)) AS total_sales_amount,
         min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date,
         TIMESTAMPTZ '{run_ts}' AS updated_at
  FROM {ps} GROUP BY product_id
)"""


T1 = "2026-07-01 00:00:00+00"
T2 = "2026-07-16 00:00:00+00"
CUSTOMER_REASON = "Missing customer_id in dim.dim_customer_source"
PRODUCT_REASON = "Missing product_id in dim.dim_product_source"

SNAPSHOT1_RELATIONS = ",\n".join([
    "s1_sales AS (SELECT * FROM sales_source)",
    conformed_customers("s1_customers", "customer_source"),
    conformed_products("s1_products", "product_source"),
    status("s1_status", "s1_sales", "s1_customers", "s1_products"),
    parked("s1_parked_customer", "s1_status", "is_missing_customer", CUSTOMER_REASON, T1),
    parked("s1_parked_product", "s1_status", "is_missing_product", PRODUCT_REASON, T1),
    customer_sales("s1_customer_sales", "s1_status", T1),
    product_sales("s1_product_sales", "s1_status", "s1_products", T1),
    summary_customers("s1_customer_summary", "s1_customer_sales", T1),
    summary_products("s1_product_summary", "s1_product_sales", T1),
])


def window_bounds(name: str, source_name: str, rel: str) -> str:
    return f"""{name} AS (
  SELECT (SELECT last_successful_watermark FROM watermark_control
          WHERE pipeline_name = 'retail_sales' AND source_name = '{source_name}') AS ws,
         coalesce((SELECT max(source_updated_at) FROM {rel}),
                  (SELECT last_successful_watermark FROM watermark_control
                   WHERE pipeline_name = 'retail_sales' AND source_name = '{source_name}')) AS we
)"""


SNAPSHOT2_RELATIONS = ",\n".join([
    SNAPSHOT2,
    conformed_customers("s2_customers", "s2_customers_raw"),
    conformed_products("s2_products", "s2_products_raw"),
    status("s2_status", "s2_sales", "s2_customers", "s2_products"),
    window_bounds("w_sales", "sales", "s2_sales"),
    window_bounds("w_customer", "customer", "s2_customers"),
    window_bounds("w_product", "product", "s2_products"),
    """ch_sales AS (
  SELECT DISTINCT sales_id FROM s2_sales, w_sales WHERE source_updated_at > ws AND source_updated_at <= we
)""",
    """ch_customers AS (
  SELECT DISTINCT customer_id FROM s2_customers, w_customer WHERE source_updated_at > ws AND source_updated_at <= we
)""",
    """ch_products AS (
  SELECT DISTINCT product_id FROM s2_products, w_product WHERE source_updated_at > ws AND source_updated_at <= we
)""",
    "cust_impact AS (SELECT DISTINCT sales_id FROM s2_sales WHERE customer_id IN (SELECT customer_id FROM ch_customers))",
    "prod_impact AS (SELECT DISTINCT sales_id FROM s2_sales WHERE product_id IN (SELECT product_id FROM ch_products))",
    parked_refresh("s2_parked_customer", "s2_status", "s1_parked_customer", "is_missing_customer", CUSTOMER_REASON, T2),
    parked_refresh("s2_parked_product", "s2_status", "s1_parked_product", "is_missing_product", PRODUCT_REASON, T2),
    """rec_customer AS (
  SELECT DISTINCT sales_id FROM s2_parked_customer WHERE customer_id IN (SELECT customer_id FROM ch_customers)
)""",
    """rec_product AS (
  SELECT DISTINCT sales_id FROM s2_parked_product WHERE product_id IN (SELECT product_id FROM ch_products)
)""",
    """aff_customer AS (
  SELECT sales_id FROM ch_sales UNION SELECT sales_id FROM cust_impact UNION SELECT sales_id FROM rec_customer
)""",
    """aff_product AS (
  SELECT sales_id FROM ch_sales UNION SELECT sales_id FROM cust_impact UNION SELECT sales_id FROM prod_impact
  UNION SELECT sales_id FROM rec_customer UNION SELECT sales_id FROM rec_product
)""",
    customer_sales("s2_cs_all", "s2_status", T2),
    product_sales("s2_ps_all", "s2_status", "s2_products", T2),
    "cs_batch AS (SELECT * FROM s2_cs_all WHERE sales_id IN (SELECT sales_id FROM aff_customer))",
    "ps_batch AS (SELECT * FROM s2_ps_all WHERE sales_id IN (SELECT sales_id FROM aff_product))",
    """s2_customer_sales AS (
  SELECT * FROM s1_customer_sales o WHERE NOT EXISTS (SELECT 1 FROM cs_batch b WHERE b.sales_id = o.sales_id)
  UNION ALL SELECT * FROM cs_batch
)""",
    """s2_product_sales AS (
  SELECT * FROM s1_product_sales o WHERE NOT EXISTS (SELECT 1 FROM ps_batch b WHERE b.sales_id = o.sales_id)
  UNION ALL SELECT * FROM ps_batch
)""",
    summary_customers("s2_customer_summary", "s2_customer_sales", T2),
    summary_products("s2_product_summary", "s2_product_sales", T2),
])

BOTH_RUNS = "WITH " + SNAPSHOT1_RELATIONS + ",\n" + SNAPSHOT2_RELATIONS + "\n"
RUN_ONE = "WITH " + SNAPSHOT1_RELATIONS + "\n"
