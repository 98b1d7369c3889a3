-- Each company's missing values per KPI.
SELECT
    *,
    round_even(10000 * missing_count / total_filings, 0) / 100 AS missing_pct,
    CASE missing_count WHEN 0 THEN 'complete' WHEN total_filings THEN 'always_missing' ELSE 'partially_missing' END
        AS status
FROM (
    SELECT company_name, kpi, count(*) AS total_filings, count(*) - count(amount) AS missing_count
    FROM (SELECT * EXCLUDE (filing_id, company_id, fiscal_year, fiscal_period, form_type, report_period) FROM kpi_history)
    UNPIVOT INCLUDE NULLS (amount FOR kpi IN (COLUMNS(* EXCLUDE company_name)))
    WHERE company_name IS NOT NULL
    GROUP BY ALL
)
