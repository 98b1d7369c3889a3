-- uses: ranking_values, market_quarters
-- The spread of each metric over four quarters.
SELECT
    span.quarter_label, metric, company_name,
    avg(abs(amount)) AS mean_abs,
    IF(min(amount) = max(amount), 0, stddev_samp(amount)) AS std_dev
FROM market_quarters span JOIN ranking_values ON list_contains(trailing_labels, ranking_values.quarter_label)
GROUP BY span.quarter_label, metric, company_name
HAVING count(*) = 4 AND mean_abs > IF(metric = 'revenue', 1e5, 1e-2)
