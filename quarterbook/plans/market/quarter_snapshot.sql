-- uses: market_metrics
-- Each company's mean metrics per quarter.
SELECT
    company_name, quarter_label,
    count(*) AS period_count,
    avg(COLUMNS(* EXCLUDE (company_name, report_period, quarter_label)))
FROM market_metrics
GROUP BY company_name, quarter_label
