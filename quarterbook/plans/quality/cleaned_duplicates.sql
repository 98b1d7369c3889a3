-- uses: clean_filings, clean_facts, clean_taxonomy, clean_presentation
-- Duplicate rows and business keys after cleaning.
SELECT
    'sub' AS table_name, quarter,
    sum(copies - 1)::BIGINT AS duplicate_rows, sum(IF(key_rows > 1, copies, 0))::BIGINT AS duplicate_keys
FROM (
    SELECT quarter, copies, sum(copies) OVER same_key AS key_rows
    FROM (SELECT *, count(*) AS copies FROM clean_filings GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY quarter, filing_id)
)
GROUP BY quarter
UNION ALL
SELECT
    'num' AS table_name, quarter,
    sum(copies - 1)::BIGINT AS duplicate_rows, sum(IF(key_rows > 1, copies, 0))::BIGINT AS duplicate_keys
FROM (
    SELECT quarter, copies, sum(copies) OVER same_key AS key_rows
    FROM (SELECT *, count(*) AS copies FROM clean_facts GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY quarter, filing_id, financial_tag, taxonomy_version, report_date, quarters, unit)
)
GROUP BY quarter
UNION ALL
SELECT
    'tag' AS table_name, quarter,
    sum(copies - 1)::BIGINT AS duplicate_rows, sum(IF(key_rows > 1, copies, 0))::BIGINT AS duplicate_keys
FROM (
    SELECT quarter, copies, sum(copies) OVER same_key AS key_rows
    FROM (SELECT *, count(*) AS copies FROM clean_taxonomy GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY quarter, financial_tag, taxonomy_version)
)
GROUP BY quarter
UNION ALL
SELECT
    'pre' AS table_name, quarter,
    sum(copies - 1)::BIGINT AS duplicate_rows, sum(IF(key_rows > 1, copies, 0))::BIGINT AS duplicate_keys
FROM (
    SELECT quarter, copies, sum(copies) OVER same_key AS key_rows
    FROM (SELECT *, count(*) AS copies FROM clean_presentation GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY quarter, filing_id, report_number, line_number, financial_tag)
)
GROUP BY quarter
