-- uses: market_metrics
-- The quarters present and their predecessors.
SELECT
    quarter_label,
    row_number() OVER newest_first::INTEGER AS position,
    lead(quarter_label) OVER newest_first AS prior_label,
    list(quarter_label) OVER (newest_first ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS trailing_labels,
    count(DISTINCT company_name) AS company_count
FROM market_metrics
GROUP BY quarter_label
WINDOW newest_first AS (ORDER BY quarter_label DESC)
