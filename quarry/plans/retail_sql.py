"""Reference SQL (DuckDB dialect) for the retail analyses, over tables registered as
``invoices``, ``invoice_lines`` and ``stock_items``.  The tests run each statement
next to the Spark analysis and compare the results."""

_DEDUPED = """
inv AS (
    SELECT * FROM invoices
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY invoice_date) = 1
)"""

_MATCHED = """
l AS (
    SELECT *, CASE WHEN regexp_matches(stock_code, '[0-9]{5}') THEN regexp_extract(stock_code, '[0-9]{5}') END AS core
    FROM invoice_lines WHERE NOT starts_with(invoice_no, 'C')
),
s AS (
    SELECT *, CASE WHEN regexp_matches(stock_code, '[0-9]{5}') THEN regexp_extract(stock_code, '[0-9]{5}') END AS core
    FROM stock_items
),
m AS (SELECT l.invoice_no, l.quantity, s.description, s.unit_price, l.core FROM l JOIN s ON l.core = s.core)"""

_REVENUE = (
    "WITH "
    + _DEDUPED
    + ","
    + _MATCHED
    + """,
rev AS (
    SELECT i.customer_id, i.country, i.invoice_no,
           CAST(m.quantity AS DECIMAL(18,0)) * CAST(m.unit_price AS DECIMAL(18,6)) * 1.3 AS revenue
    FROM inv i JOIN m ON i.invoice_no = m.invoice_no
    WHERE NOT starts_with(i.invoice_no, 'C')
)"""
)

_SEGMENTS = (
    _REVENUE
    + """,
cust AS (
    SELECT customer_id, country, CAST(sum(revenue) AS DOUBLE) AS revenue
    FROM rev WHERE customer_id IS NOT NULL GROUP BY 1, 2
),
e AS (SELECT quantile_cont(revenue, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS q FROM cust),
seg AS (
    SELECT cust.*, CASE (q[1] < revenue)::INT + (q[2] < revenue)::INT + (q[3] < revenue)::INT
                        + (q[4] < revenue)::INT + (q[5] < revenue)::INT + (q[6] < revenue)::INT
                   WHEN 1 THEN 'Q1' WHEN 2 THEN 'Q2' WHEN 3 THEN 'Q3' WHEN 4 THEN 'Q4' WHEN 5 THEN 'Q5' END AS segment
    FROM cust, e
)"""
)

INVOICES_DEDUPE = (
    "WITH " + _DEDUPED + " SELECT invoice_no, customer_id, country, invoice_date FROM inv"
)

INVOICE_SUMMARY = (
    "WITH "
    + _DEDUPED
    + """
SELECT count(*) AS n_invoices,
       avg(CASE WHEN starts_with(invoice_no, 'C') THEN 0.0 ELSE 1.0 END)::DOUBLE AS shipped_fraction,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS distinct_customers
FROM inv"""
)

INVOICE_COUNTRY_COUNTS = (
    "WITH " + _DEDUPED + " SELECT country, count(*) AS n FROM inv GROUP BY 1 ORDER BY 2 DESC, 1"
)

PRICE_PROFILE = """
SELECT count(*) FILTER (WHERE unit_price <= 2) AS cheap_items,
       avg(unit_price) AS mean_price,
       quantile_cont(unit_price, 0.5) AS median_price,
       (count(*) FILTER (WHERE unit_price < (SELECT avg(unit_price) FROM stock_items)))::DOUBLE
           / count(DISTINCT stock_code) AS below_mean_share
FROM stock_items"""

PRICE_HISTOGRAM = """
WITH b AS (SELECT range::INT AS bin FROM range(70)),
c AS (
    SELECT least(floor(unit_price / 0.5), 69)::INT AS bin, count(*) AS n
    FROM stock_items WHERE unit_price >= 0 AND unit_price <= 35 GROUP BY 1
)
SELECT b.bin, CAST(b.bin * 0.5 AS DOUBLE) AS lower, CAST((b.bin + 1) * 0.5 AS DOUBLE) AS upper, coalesce(c.n, 0) AS n
FROM b LEFT JOIN c USING (bin)"""

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null, count(*) AS n_rows FROM {t}"
    for t, cols in (
        ("invoices", ["invoice_no", "customer_id", "country", "invoice_date"]),
        ("invoice_lines", ["invoice_no", "stock_code", "quantity"]),
        ("stock_items", ["stock_code", "description", "unit_price"]),
    )
    for c in cols
)

TOP_CUSTOMERS = (
    "WITH "
    + _DEDUPED
    + """
SELECT customer_id, count(*) AS n_invoices FROM inv
WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""
)

TOP_INVOICE_QUANTITY = (
    "WITH "
    + _DEDUPED
    + """
SELECT i.customer_id, i.invoice_no, avg(l.quantity) AS mean_quantity
FROM inv i JOIN invoice_lines l ON i.invoice_no = l.invoice_no
WHERE NOT starts_with(i.invoice_no, 'C') AND i.customer_id IS NOT NULL
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 10"""
)

TOP_ITEMS_SOLD = (
    "WITH "
    + _MATCHED
    + """
SELECT description, sum(quantity)::BIGINT AS total_quantity FROM m
WHERE description IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""
)

TOP_ITEMS_ORDERED = (
    "WITH " + _MATCHED + " SELECT core AS stock_core, count(*) AS n_lines FROM m GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)

TOP_INVOICES = (
    _REVENUE
    + """
SELECT invoice_no, CAST(sum(revenue) AS DOUBLE) AS revenue FROM rev GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"""
)

CUSTOMER_SEGMENTS = (
    _SEGMENTS
    + """
SELECT customer_id, country, revenue, segment,
       coalesce(segment = 'Q1', false)::INT AS q1, coalesce(segment = 'Q2', false)::INT AS q2,
       coalesce(segment = 'Q3', false)::INT AS q3, coalesce(segment = 'Q4', false)::INT AS q4,
       coalesce(segment = 'Q5', false)::INT AS q5
FROM seg"""
)

SEGMENT_REVENUE = (
    _SEGMENTS
    + """
SELECT segment, CAST(sum(CAST(revenue AS DECIMAL(38,10))) AS DOUBLE) AS revenue
FROM seg WHERE segment IS NOT NULL GROUP BY 1"""
)

COUNTRY_SEGMENTS = (
    _SEGMENTS
    + """
SELECT country,
       count(*) FILTER (WHERE segment = 'Q1') AS q1, count(*) FILTER (WHERE segment = 'Q2') AS q2,
       count(*) FILTER (WHERE segment = 'Q3') AS q3, count(*) FILTER (WHERE segment = 'Q4') AS q4,
       count(*) FILTER (WHERE segment = 'Q5') AS q5
FROM seg WHERE segment IS NOT NULL GROUP BY 1"""
)

INVOICE_LINES_VALIDATE = """
SELECT l.invoice_no, l.stock_code, l.quantity,
       CASE WHEN l.invoice_no NOT IN (SELECT invoice_no FROM invoices) THEN 'unknown_invoice'
            ELSE 'unknown_stock' END AS reason
FROM invoice_lines l
WHERE l.invoice_no NOT IN (SELECT invoice_no FROM invoices)
   OR l.stock_code NOT IN (SELECT stock_code FROM stock_items)"""

REISSUED_INVOICE_NUMBERS = """
SELECT invoice_no, count(*) AS n_headers,
       count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS n_customers,
       min(invoice_date) AS first_sent, max(invoice_date) AS last_sent
FROM (SELECT DISTINCT * FROM invoices) GROUP BY 1
HAVING count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) > 1"""

CATALOGUE_CONFLICTS = """
SELECT stock_code, count(*) AS n_rows, count(DISTINCT unit_price) AS n_prices,
       min(unit_price) AS min_price, max(unit_price) AS max_price
FROM stock_items GROUP BY 1 HAVING count(DISTINCT unit_price) > 1"""

ITEMS_BOUGHT_TOGETHER = """
WITH l AS (
    SELECT DISTINCT invoice_no, regexp_extract(stock_code, '[0-9]{5}') AS item
    FROM invoice_lines WHERE NOT starts_with(invoice_no, 'C') AND regexp_matches(stock_code, '[0-9]{5}')
),
n AS (SELECT item, count(*) AS n FROM l GROUP BY item),
p AS (
    SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_invoices
    FROM l a JOIN l b ON a.invoice_no = b.invoice_no AND a.item < b.item GROUP BY 1, 2
)
SELECT item_a, item_b, n_invoices, n_invoices / x.n AS share_of_a, n_invoices / y.n AS share_of_b,
       n_invoices * (SELECT count(DISTINCT invoice_no) FROM l) / (x.n * y.n) AS lift
FROM p JOIN n x ON x.item = item_a JOIN n y ON y.item = item_b"""

CUSTOMER_COHORTS = (
    "WITH "
    + _DEDUPED
    + """,
c AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoice_date)::DATE AS m FROM inv
    WHERE NOT starts_with(invoice_no, 'C') AND customer_id IS NOT NULL
),
f AS (SELECT customer_id, min(m) AS first FROM c GROUP BY 1),
s AS (SELECT first, count(*) AS size FROM f GROUP BY 1),
spine AS (
    SELECT first, size, unnest(range(date_diff('month', first, (SELECT max(m) FROM c)) + 1)) AS k FROM s
),
n AS (
    SELECT first, date_diff('month', first, m) AS k, count(*) AS n FROM c JOIN f USING (customer_id) GROUP BY 1, 2
)
SELECT strftime(first, '%Y-%m') AS cohort, k::INT AS months_later, coalesce(n, 0) AS n_customers,
       coalesce(n, 0) / size AS retention
FROM spine LEFT JOIN n USING (first, k)"""
)

REVENUE_CONCENTRATION = (
    _REVENUE
    + """,
c AS (SELECT customer_id, sum(revenue) AS revenue FROM rev WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, CAST(revenue AS DOUBLE) AS revenue, row_number() OVER w AS position,
       row_number() OVER w / count(*) OVER () AS share_of_customers,
       CAST(sum(revenue) OVER w AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS share_of_revenue
FROM c WINDOW w AS (ORDER BY revenue DESC, customer_id ROWS UNBOUNDED PRECEDING)"""
)
