-- uses: current_period_facts, tag_map
-- Each quarter's most widely used tags without a KPI.
SELECT
    quarter,
    row_number() OVER (PARTITION BY quarter ORDER BY filing_count DESC, financial_tag)::INTEGER AS position,
    financial_tag, filing_count, fact_count
FROM (
    SELECT quarter, financial_tag, count(DISTINCT filing_id) AS filing_count, count(*) AS fact_count
    FROM current_period_facts ANTI JOIN tag_map USING (quarter, financial_tag)
    WHERE financial_tag IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 20
