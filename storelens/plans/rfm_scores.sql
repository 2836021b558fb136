-- rfm_scores: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY loaded_at DESC) AS rn
    FROM receipt_lines) WHERE rn = 1),
heads AS (
  SELECT DISTINCT receipt_id, store_id, channel, member_id, currency, opened_at,
         lower(trim(payment_method)) AS payment_method
  FROM receipts WHERE status = 'completed'),
rates AS (
  SELECT rate_date, currency, eur_per_unit FROM (
    SELECT *, row_number() OVER (PARTITION BY rate_date, currency ORDER BY published_at DESC) AS rn
    FROM fx_rates) WHERE rn = 1),
base AS (
  SELECT l.receipt_id, l.line_no, CAST(h.opened_at AS DATE) AS sale_date, h.opened_at, h.store_id,
         h.channel, h.member_id, l.product_id, p.category, l.quantity, l.is_return, l.promo_code,
         h.currency, CAST(round(l.quantity * l.unit_price - l.discount_amount, 2) AS DECIMAL(18,2))
           AS local_value,
         l.unit_price, p.unit_cost, h.payment_method
  FROM lines l JOIN heads h USING (receipt_id) LEFT JOIN products p USING (product_id)),
sales AS (
  SELECT b.*, CAST(round(b.local_value * r.eur_per_unit, 2) AS DECIMAL(18,2)) AS eur_value,
         r.rate_date
  FROM base b ASOF LEFT JOIN rates r ON b.currency = r.currency AND b.sale_date >= r.rate_date)

, m AS (
  SELECT member_id, max(sale_date) AS last_sale_date,
         CAST(DATE '2026-01-01' - max(sale_date) AS INTEGER) AS recency_days,
         count(DISTINCT receipt_id) AS frequency,
         CAST(coalesce(sum(eur_value), 0) AS DECIMAL(18,2)) AS monetary_eur
  FROM sales WHERE member_id IS NOT NULL AND sale_date < DATE '2026-01-01'
  GROUP BY member_id),
q AS (
  SELECT quantile_cont(CAST(recency_days AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qr,
         quantile_cont(CAST(frequency AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qf,
         quantile_cont(CAST(monetary_eur AS DOUBLE), [0.2, 0.4, 0.6, 0.8]) AS qm
  FROM m),
s AS (
  SELECT m.*,
         CAST(5 - (CAST(q.qr[1] < m.recency_days AS INTEGER) + CAST(q.qr[2] < m.recency_days AS INTEGER) + CAST(q.qr[3] < m.recency_days AS INTEGER) + CAST(q.qr[4] < m.recency_days AS INTEGER)) AS INTEGER) AS r_score,
         CAST(1 + (CAST(q.qf[1] < m.frequency AS INTEGER) + CAST(q.qf[2] < m.frequency AS INTEGER) + CAST(q.qf[3] < m.frequency AS INTEGER) + CAST(q.qf[4] < m.frequency AS INTEGER)) AS INTEGER) AS f_score,
         CAST(1 + (CAST(q.qm[1] < CAST(m.monetary_eur AS DOUBLE) AS INTEGER) + CAST(q.qm[2] < CAST(m.monetary_eur AS DOUBLE) AS INTEGER) + CAST(q.qm[3] < CAST(m.monetary_eur AS DOUBLE) AS INTEGER) + CAST(q.qm[4] < CAST(m.monetary_eur AS DOUBLE) AS INTEGER))
              AS INTEGER) AS m_score
  FROM m, q)
SELECT member_id, last_sale_date, recency_days, frequency, monetary_eur, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell
FROM s
