-- uses: ranking_values, market_quarters
-- Changes since the market's prior quarter.
SELECT
    now.quarter_label, now.metric, now.company_name, prior_label,
    now.amount AS current_value,
    past.amount AS prior_value,
    IF(
        now.metric = 'revenue',
        least(greatest((now.amount - past.amount) / nullif(abs(past.amount), 0) * 100, -999), 999),
        now.amount - past.amount
    ) AS delta
FROM (FROM ranking_values JOIN market_quarters USING (quarter_label)) now
JOIN ranking_values past
    ON past.company_name = now.company_name AND past.metric = now.metric AND past.quarter_label = prior_label
WHERE now.metric != 'revenue' OR abs(past.amount) > 1000
