-- uses: company_periods
-- Alerts from comparing each period with the one before.
SELECT *, margin_compression::INTEGER + negative_leverage::INTEGER + sales_contraction::INTEGER AS alert_count
FROM (
    SELECT
        company_name, report_period,
        lag(report_period) OVER w AS previous_period,
        (revenue - lag(revenue) OVER w) / nullif(abs(lag(revenue) OVER w), 0) * 100 AS revenue_growth_pct,
        (opex - lag(opex) OVER w) / nullif(abs(lag(opex) OVER w), 0) * 100 AS opex_growth_pct,
        coalesce(gross_margin_pct < lag(gross_margin_pct) OVER w, false) AS margin_compression,
        coalesce(opex_growth_pct > revenue_growth_pct, false) AS negative_leverage,
        coalesce(revenue_growth_pct < 0, false) AS sales_contraction
    FROM (SELECT *, revenue - operating_income AS opex FROM company_periods)
    WINDOW w AS (PARTITION BY company_name ORDER BY report_period)
)
