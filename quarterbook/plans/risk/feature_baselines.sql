-- uses: market_feature_values
-- The market's median and spread of each ratio.
SELECT
    feature,
    count(*) AS row_count,
    median(amount) AS median,
    IF(count(*) > 1 AND min(amount) = max(amount), 1, stddev_samp(amount)) AS std_dev,
    IF(feature IN ('debt_to_assets', 'equity_multiplier', 'sloan_ratio'), 1, -1) AS direction
FROM market_feature_values
GROUP BY feature
