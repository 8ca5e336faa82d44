"""Jobs over cleaned sale lines: cleaning, RFM segments, daily series and
sales reports.

Each job takes the Spark session and the folder holding the tables and
returns a DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over the raw ``invoice_lines`` table; the tests run them in DuckDB.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.columns import materialize
from basketry.operators import baskets, cleaning, reports, rfm, timeseries
from basketry.sources.tables import read_invoice_lines


def cleaned_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned sale lines every later job starts from."""
    return cleaning.clean_transactions(read_invoice_lines(spark, base_dir))


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.rfm_segments(cleaned_lines(spark, base_dir))


def daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shop-wide revenue per day with sales, ``(ds, y)``."""
    return timeseries.daily_revenue(cleaned_lines(spark, base_dir))


# ---------------------------------------------------------------- jobs


def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.cleaning_funnel(read_invoice_lines(spark, base_dir))


def customer_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_rfm(spark, base_dir)


def country_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments of customers among those of their own country."""
    return rfm.country_segments(cleaned_lines(spark, base_dir))


def segment_migration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who is won, lost or kept: moves between segments from month end to month end."""
    return rfm.segment_migration(materialize(cleaned_lines(spark, base_dir).select("CustomerID", "InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice")))


def basket_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products bought together, for cross-selling displays."""
    return baskets.basket_pairs(cleaned_lines(spark, base_dir))


def daily_revenue_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.rolling_features(daily_series(spark, base_dir))


def product_daily_features(spark: SparkSession, base_dir: str) -> DataFrame:
    daily = timeseries.daily_revenue(cleaned_lines(spark, base_dir), keys=("StockCode",))
    return timeseries.rolling_features(daily, keys=("StockCode",))


def sales_in_date_range(
    spark: SparkSession, base_dir: str, start: date | str | None = "2023-03-01", end: date | str | None = "2023-05-31"
) -> DataFrame:
    """Cleaned lines sold on a calendar day from ``start`` to ``end``."""
    raw = cleaning.filter_date_range(read_invoice_lines(spark, base_dir), start, end)
    return cleaning.clean_transactions(raw)


def sales_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sales_kpis(cleaned_lines(spark, base_dir))


def revenue_trend_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_trend(cleaned_lines(spark, base_dir), "day")


def revenue_trend_weekly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_trend(cleaned_lines(spark, base_dir), "week")


def revenue_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_trend(cleaned_lines(spark, base_dir), "month")


def top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_by_revenue(cleaned_lines(spark, base_dir), "Description", 10)


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_by_revenue(cleaned_lines(spark, base_dir), "Country", 10)


def revenue_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_by_weekday(cleaned_lines(spark, base_dir))


def revenue_year_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_year_month(cleaned_lines(spark, base_dir))


def order_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.order_value_histogram(cleaned_lines(spark, base_dir))


def month_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.month_seasonality(daily_series(spark, base_dir))


def series_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_series(spark, base_dir).agg(
        F.count(F.lit(1)).cast("long").alias("n_days"), F.min("ds").alias("first_ds"), F.max("ds").alias("last_ds")
    )


def customer_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.customer_histograms(customer_rfm(spark, base_dir))


def rfm_score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rfm_score_distribution(customer_rfm(spark, base_dir))


def top_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_customers(customer_rfm(spark, base_dir))


def segment_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_distribution(customer_rfm(spark, base_dir))


def segment_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_revenue(customer_rfm(spark, base_dir))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.segment_summary(customer_rfm(spark, base_dir))


def sample_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sample_customers(customer_rfm(spark, base_dir))


# ------------------------------------------------------ reference SQL

CLEANED_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CAST(CustomerID AS BIGINT) AS CustomerID, Country,
       CAST(Quantity * UnitPrice AS DOUBLE) AS TotalAmount,
       CAST(year(InvoiceDate) AS INTEGER) AS Year,
       CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS DayOfWeek,
       CAST(InvoiceDate AS DATE) AS Date
FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
                      UnitPrice, CustomerID, Country
      FROM invoice_lines
      WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false)
        AND CustomerID IS NOT NULL)
WHERE Quantity > 0 AND UnitPrice > 0
"""

WITH_CLEANED = f"WITH cleaned AS ({CLEANED_LINES_SQL})"

def rfm_cte(source: str = "cleaned", p: str = "") -> str:
    """RFM scores over the lines in CTE ``source``; CTE names get prefix ``p``
    and the result is ``{p}rfm``."""
    return f"""
{p}base AS (
  SELECT CustomerID, max(InvoiceDate) AS last_ts, count(DISTINCT InvoiceNo) AS Frequency,
         sum(Quantity * UnitPrice) AS monetary_exact
  FROM {source} GROUP BY CustomerID),
{p}snap AS (SELECT max(InvoiceDate) + INTERVAL 1 DAY AS snapshot FROM {source}),
{p}rec AS (
  SELECT CustomerID,
         CAST(floor(date_diff('microsecond', last_ts, snapshot) / 86400000000.0) AS INTEGER) AS Recency,
         CAST(Frequency AS BIGINT) AS Frequency, CAST(monetary_exact AS DOUBLE) AS Monetary, monetary_exact
  FROM {p}base, {p}snap),
{p}edges AS (SELECT quantile_cont(Recency, [0.2, 0.4, 0.6, 0.8]) AS e FROM {p}rec),
{p}ranked AS (
  SELECT {p}rec.*, count(*) OVER () AS n,
         row_number() OVER (ORDER BY Frequency, CustomerID) AS rf,
         row_number() OVER (ORDER BY monetary_exact, CustomerID) AS rm,
         5 - ((Recency > e[1])::INT + (Recency > e[2])::INT + (Recency > e[3])::INT + (Recency > e[4])::INT) AS R_Score
  FROM {p}rec, {p}edges),
{p}scored AS (
  SELECT CustomerID, Recency, Frequency, Monetary, CAST(R_Score AS INTEGER) AS R_Score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (rf - 1) / (n - 1))) END AS INTEGER) AS F_Score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (rm - 1) / (n - 1))) END AS INTEGER) AS M_Score
  FROM {p}ranked),
{p}rfm AS (
  SELECT CustomerID, Recency, Frequency, Monetary, R_Score, F_Score, M_Score,
         CAST(R_Score + F_Score + M_Score AS INTEGER) AS RFM_Score,
         CASE WHEN R_Score + F_Score + M_Score >= 13 THEN 'Champions'
              WHEN R_Score >= 4 AND F_Score >= 3 THEN 'Loyal Customers'
              WHEN R_Score >= 3 AND F_Score = 1 THEN 'Potential Loyalists'
              WHEN R_Score <= 2 AND F_Score >= 3 THEN 'At-Risk'
              WHEN R_Score = 1 AND F_Score = 1 THEN 'Lost'
              ELSE 'Others' END AS Segment
  FROM {p}scored)
"""


CUSTOMER_RFM_CTE = rfm_cte()

WITH_RFM = f"{WITH_CLEANED}, {CUSTOMER_RFM_CTE}"



def grouped_rfm_sql(group: str) -> str:
    """RFM scores within each ``group``, from the CTE ``base`` with its
    customers' last_ts, Frequency, monetary_exact and snapshot."""
    return f"""
rec AS (
  SELECT {group}, CustomerID, CAST(floor(date_diff('microsecond', last_ts, snapshot) / 86400000000.0) AS INTEGER) AS Recency,
         CAST(Frequency AS BIGINT) AS Frequency, CAST(monetary_exact AS DOUBLE) AS Monetary, monetary_exact FROM base),
edges AS (SELECT {group}, quantile_cont(Recency, [0.2, 0.4, 0.6, 0.8]) AS e, count(*) AS n FROM rec GROUP BY {group}),
ranked AS (
  SELECT rec.*, n, row_number() OVER (PARTITION BY {group} ORDER BY Frequency, CustomerID) AS rf,
         row_number() OVER (PARTITION BY {group} ORDER BY monetary_exact, CustomerID) AS rm,
         5 - ((Recency > e[1])::INT + (Recency > e[2])::INT + (Recency > e[3])::INT + (Recency > e[4])::INT) AS R_Score
  FROM rec JOIN edges USING ({group})),
scored AS (
  SELECT {group}, CustomerID, Recency, Frequency, Monetary, CAST(R_Score AS INTEGER) AS R_Score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (rf - 1) / (n - 1))) END AS INTEGER) AS F_Score,
         CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(5.0 * (rm - 1) / (n - 1))) END AS INTEGER) AS M_Score
  FROM ranked),
segments AS (
  SELECT *, R_Score + F_Score + M_Score AS RFM_Score,
         CASE WHEN R_Score + F_Score + M_Score >= 13 THEN 'Champions'
              WHEN R_Score >= 4 AND F_Score >= 3 THEN 'Loyal Customers'
              WHEN R_Score >= 3 AND F_Score = 1 THEN 'Potential Loyalists'
              WHEN R_Score <= 2 AND F_Score >= 3 THEN 'At-Risk'
              WHEN R_Score = 1 AND F_Score = 1 THEN 'Lost'
              ELSE 'Others' END AS Segment
  FROM scored)
"""


COUNTRY_RFM_SEGMENTS_SQL = f"""{WITH_CLEANED},
base AS (SELECT Country, CustomerID, max(InvoiceDate) AS last_ts, count(DISTINCT InvoiceNo) AS Frequency,
                sum(Quantity * UnitPrice) AS monetary_exact,
                (SELECT max(InvoiceDate) + INTERVAL 1 DAY FROM cleaned) AS snapshot
         FROM cleaned GROUP BY Country, CustomerID),
{grouped_rfm_sql('Country')}
SELECT * FROM segments"""

SEGMENT_MIGRATION_SQL = f"""{WITH_CLEANED},
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(InvoiceDate)), max(InvoiceDate), INTERVAL 1 MONTH)) AS DATE) AS month
           FROM cleaned),
seen AS (SELECT months.month AS month, CustomerID, InvoiceNo, InvoiceDate, Quantity, UnitPrice
         FROM months JOIN cleaned ON InvoiceDate < months.month + INTERVAL 1 MONTH),
snaps AS (SELECT month, max(InvoiceDate) + INTERVAL 1 DAY AS snapshot FROM seen GROUP BY month),
base AS (SELECT month, CustomerID, max(InvoiceDate) AS last_ts, count(DISTINCT InvoiceNo) AS Frequency,
                sum(Quantity * UnitPrice) AS monetary_exact, any_value(snapshot) AS snapshot
         FROM seen JOIN snaps USING (month) GROUP BY month, CustomerID),
{grouped_rfm_sql('month')}
SELECT a.month, coalesce(b.Segment, 'New') AS from_segment, a.Segment AS to_segment, count(*) AS customers
FROM segments a LEFT JOIN segments b ON b.CustomerID = a.CustomerID AND b.month = a.month - INTERVAL 1 MONTH
GROUP BY ALL"""

BASKET_PAIRS_SQL = f"""{WITH_CLEANED},
items AS (SELECT DISTINCT InvoiceNo, StockCode FROM cleaned),
single AS (SELECT StockCode, count(*) AS invoices FROM items GROUP BY StockCode),
n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items),
pairs AS (SELECT a.StockCode AS product_a, b.StockCode AS product_b, count(*) AS pair_invoices
          FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL)
SELECT product_a, product_b, pair_invoices, x.invoices AS invoices_a, y.invoices AS invoices_b,
       CAST(pair_invoices AS DOUBLE) / n AS support, CAST(pair_invoices AS DOUBLE) * n / (x.invoices * y.invoices) AS lift
FROM pairs, n, single x, single y WHERE x.StockCode = product_a AND y.StockCode = product_b"""

DAILY_REVENUE_CTE = """
daily AS (SELECT Date AS ds, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS y FROM cleaned GROUP BY Date)
"""

WITH_DAILY = f"{WITH_CLEANED}, {DAILY_REVENUE_CTE}"


def _features_sql(keys: str) -> str:
    part = f"PARTITION BY {keys} " if keys else ""
    lead = f"{keys}, " if keys else ""
    w = f"({part}ORDER BY ds"
    lags = ",\n".join(
        f"coalesce(lag(y, {k}) OVER {w}), CASE WHEN count(*) OVER ({part.strip()}) > {k} THEN "
        f"first_value(y) OVER {w} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) END) AS lag_{k}"
        for k in (1, 7, 30)
    )
    return f"""
SELECT {lead}ds, y,
  avg(y) OVER {w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_mean,
  avg(y) OVER {w} ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS rolling_30d_mean,
  coalesce(stddev_samp(y) OVER {w} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS rolling_7d_std,
  {lags}
FROM daily"""


CLEANED_LINES_QUERY_SQL = f"{WITH_CLEANED} SELECT * FROM cleaned"

CLEANING_FUNNEL_SQL = """
WITH s AS (
  SELECT
    (SELECT count(*) FROM invoice_lines) AS raw,
    (SELECT count(*) FROM invoice_lines WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false)) AS c1,
    (SELECT count(*) FROM invoice_lines WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false)
        AND CustomerID IS NOT NULL) AS c2,
    (SELECT count(*) FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
        UnitPrice, CustomerID, Country FROM invoice_lines
        WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND CustomerID IS NOT NULL)) AS c3,
    (SELECT count(*) FROM (SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate,
        UnitPrice, CustomerID, Country FROM invoice_lines
        WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND CustomerID IS NOT NULL
          AND Quantity > 0 AND UnitPrice > 0)) AS c4),
steps AS (
  SELECT 0 AS step, 'raw' AS rule, raw AS rows_left, raw AS prev, raw FROM s UNION ALL
  SELECT 1, 'drop_cancellations', c1, raw, raw FROM s UNION ALL
  SELECT 2, 'drop_null_customers', c2, c1, raw FROM s UNION ALL
  SELECT 3, 'drop_duplicates', c3, c2, raw FROM s UNION ALL
  SELECT 4, 'keep_positive', c4, c3, raw FROM s UNION ALL
  SELECT 5, 'total', c4, raw, raw FROM s)
SELECT CAST(step AS INTEGER) AS step, rule, CAST(rows_left AS BIGINT) AS rows_left,
       CAST(prev - rows_left AS BIGINT) AS rows_removed,
       CAST(100.0 * (prev - rows_left) / raw AS DOUBLE) AS pct_removed
FROM steps
"""

CUSTOMER_RFM_SEGMENTS_SQL = f"{WITH_RFM} SELECT * FROM rfm"

DAILY_REVENUE_FEATURES_SQL = f"{WITH_DAILY} {_features_sql('')}"

PRODUCT_DAILY_FEATURES_SQL = f"""{WITH_CLEANED},
daily AS (SELECT StockCode, Date AS ds, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS y
          FROM cleaned GROUP BY StockCode, Date)
{_features_sql('StockCode')}"""

SALES_IN_DATE_RANGE_SQL = f"""{WITH_CLEANED}
SELECT * FROM cleaned WHERE Date BETWEEN DATE '2023-03-01' AND DATE '2023-05-31'"""

SALES_KPIS_SQL = f"""{WITH_CLEANED}
SELECT CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS orders,
       CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers,
       CAST(sum(Quantity * UnitPrice) AS DOUBLE) / count(*) AS avg_line_amount,
       CAST(sum(Quantity * UnitPrice) AS DOUBLE) / count(DISTINCT Date) AS avg_daily_revenue
FROM cleaned"""


def _trend_sql(label: str, calendar: str) -> str:
    return f"""{WITH_CLEANED},
per AS (SELECT {label} AS period, sum(Quantity * UnitPrice) AS rev FROM cleaned GROUP BY 1),
cal AS ({calendar})
SELECT cal.period, coalesce(CAST(per.rev AS DOUBLE), 0.0) AS revenue
FROM cal LEFT JOIN per USING (period)"""


REVENUE_TREND_DAILY_SQL = _trend_sql(
    "Date",
    "SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 DAY)) AS DATE) AS period FROM per",
)

REVENUE_TREND_WEEKLY_SQL = _trend_sql(
    "CAST(Date + (6 - (isodow(Date) - 1)) * INTERVAL 1 DAY AS DATE)",
    "SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 7 DAY)) AS DATE) AS period FROM per",
)

REVENUE_TREND_MONTHLY_SQL = _trend_sql(
    "last_day(Date)",
    "SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(period)), "
    "date_trunc('month', max(period)), INTERVAL 1 MONTH)) AS DATE)) AS period FROM per",
)


def _top_sql(key: str, n: int) -> str:
    return f"""{WITH_CLEANED},
per AS (SELECT {key}, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS revenue
        FROM cleaned WHERE {key} IS NOT NULL GROUP BY {key})
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, {key}) AS INTEGER) AS rank, {key}, revenue
FROM per QUALIFY rank <= {n}"""


TOP_PRODUCTS_SQL = _top_sql("Description", 10)
TOP_COUNTRIES_SQL = _top_sql("Country", 10)

REVENUE_BY_WEEKDAY_SQL = f"""{WITH_CLEANED},
days AS (SELECT * FROM (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'),
                               (4, 'Friday'), (5, 'Saturday'), (6, 'Sunday')) t(day_index, day_name)),
per AS (SELECT DayOfWeek AS day_index, CAST(sum(Quantity * UnitPrice) AS DOUBLE) AS revenue
        FROM cleaned GROUP BY 1)
SELECT CAST(days.day_index AS INTEGER) AS day_index, day_name, revenue
FROM days LEFT JOIN per USING (day_index)"""

REVENUE_YEAR_MONTH_SQL = f"""{WITH_CLEANED}
SELECT Year, {", ".join(
    f"coalesce(CAST(sum(CASE WHEN Month = {m} THEN Quantity * UnitPrice END) AS DOUBLE), 0.0) AS {n}"
    for m, n in enumerate(reports.MONTH_NAMES, start=1))}
FROM cleaned GROUP BY Year"""


def _histogram_sql(source: str, column: str, bins: int, label: str, measure: str | None = None) -> str:
    head = f"'{measure}' AS measure, " if measure else ""
    return f"""
SELECT {head}CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS bin_lo, lo + g.bin * w AS bin_hi,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS {label}
FROM (SELECT min(CAST({column} AS DOUBLE)) AS lo, max(CAST({column} AS DOUBLE)) AS hi,
             (max(CAST({column} AS DOUBLE)) - min(CAST({column} AS DOUBLE))) / {bins}.0 AS w FROM {source}) s
CROSS JOIN range(1, {bins + 1}) g(bin)
LEFT JOIN (
  SELECT b, count(*) AS cnt FROM (
    SELECT CASE WHEN s2.hi = s2.lo THEN 1
                ELSE least(greatest(CAST(floor((CAST({column} AS DOUBLE) - s2.lo) / s2.w) AS INTEGER) + 1, 1), {bins})
           END AS b
    FROM {source},
         (SELECT min(CAST({column} AS DOUBLE)) AS lo, max(CAST({column} AS DOUBLE)) AS hi,
                 (max(CAST({column} AS DOUBLE)) - min(CAST({column} AS DOUBLE))) / {bins}.0 AS w FROM {source}) s2
    WHERE {column} IS NOT NULL)
  GROUP BY b) c ON c.b = g.bin"""


ORDER_VALUE_HISTOGRAM_SQL = f"""{WITH_CLEANED},
kept AS (SELECT TotalAmount FROM cleaned
         WHERE TotalAmount < (SELECT quantile_cont(TotalAmount, 0.99) FROM cleaned))
{_histogram_sql('kept', 'TotalAmount', 60, 'lines')}"""

CUSTOMER_HISTOGRAMS_SQL = f"""{WITH_RFM}
{_histogram_sql('rfm', 'Recency', 40, 'customers', 'Recency')}
UNION ALL {_histogram_sql('rfm', 'Frequency', 40, 'customers', 'Frequency')}
UNION ALL {_histogram_sql('rfm', 'Monetary', 40, 'customers', 'Monetary')}"""

MONTH_SEASONALITY_SQL = f"""{WITH_DAILY},
months AS (SELECT * FROM (VALUES {", ".join(f"({i}, '{n}')" for i, n in enumerate(reports.MONTH_NAMES, start=1))})
           t(month, month_name)),
per AS (SELECT month(ds) AS month, avg(y) AS avg_revenue FROM daily GROUP BY 1)
SELECT CAST(months.month AS INTEGER) AS month, month_name, avg_revenue FROM months LEFT JOIN per USING (month)"""

SERIES_EXTENT_SQL = f"""{WITH_DAILY}
SELECT CAST(count(*) AS BIGINT) AS n_days, min(ds) AS first_ds, max(ds) AS last_ds FROM daily"""

RFM_SCORE_DISTRIBUTION_SQL = f"""{WITH_RFM}
SELECT RFM_Score, CAST(count(*) AS BIGINT) AS customers FROM rfm GROUP BY RFM_Score"""

TOP_CUSTOMERS_SQL = f"""{WITH_RFM}
SELECT CAST(row_number() OVER (ORDER BY Monetary DESC, CustomerID) AS INTEGER) AS rank,
       CustomerID, Recency, Frequency, Monetary, RFM_Score, Segment
FROM rfm QUALIFY rank <= 20"""

SEGMENT_DISTRIBUTION_SQL = f"""{WITH_RFM}
SELECT Segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) * 100.0 / (SELECT count(*) FROM rfm) AS DOUBLE) AS pct
FROM rfm GROUP BY Segment"""

SEGMENT_REVENUE_SQL = f"""{WITH_RFM}
SELECT Segment, sum(Monetary) AS revenue FROM rfm GROUP BY Segment"""


def round2_sql(x: str) -> str:
    """Round a double to 2 places, ties to even on the scaled value."""
    return f"(round_even(CAST({x} AS DOUBLE) * 100.0, 0) / 100.0)"


SEGMENT_SUMMARY_SQL = f"""{WITH_RFM}
SELECT Segment, CAST(count(*) AS BIGINT) AS customers,
       {round2_sql('avg(Recency)')} AS avg_recency,
       {round2_sql('avg(Frequency)')} AS avg_frequency,
       {round2_sql('avg(Monetary)')} AS avg_monetary
FROM rfm GROUP BY Segment"""
