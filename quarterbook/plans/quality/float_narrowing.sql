-- uses: clean_facts
-- What single precision would lose per quarter.
SELECT *, IF(lossy_count = 0, 'float', 'double') AS storage_type
FROM (
    SELECT quarter, count(loss) AS value_count, count(*) FILTER (loss > 5e-4) AS lossy_count, max(loss) AS max_error
    FROM (
        SELECT
            quarter,
            abs(abs(reported_value) - least(abs(reported_value), 3.4028234663852886e38)::FLOAT::DOUBLE) AS loss
        FROM clean_facts
    )
    GROUP BY quarter
)
