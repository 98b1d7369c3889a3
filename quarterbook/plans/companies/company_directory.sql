-- uses: eligible_companies
-- The company picker.
SELECT
    company_name,
    row_number() OVER (ORDER BY company_name) AS position,
    array_to_string([
        upper(run[1]) || lower(run[2:])
        FOR run IN regexp_extract_all(company_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
    ], '') AS display_name,
    array_to_string([
        upper(run[1]) || lower(run[2:])
        FOR run IN regexp_extract_all(brief, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+')
    ], '') AS short_name,
    lower(words[1]) AS first_word,
    replace(lower(company_name), ' ', '_') || '_financial_report.csv' AS export_file
FROM (
    SELECT
        company_name,
        regexp_extract_all(company_name, '[^\pZ\t-\r\x{85}]+') AS words,
        [word FOR word IN words IF upper(word) NOT IN (
            'INC', 'INC.', 'CORP', 'CORP.', 'LLC', 'LTD', 'LTD.', 'CO.', 'CO', 'PLC', 'GROUP', 'HOLDINGS', 'HOLDING'
        )] AS telling,
        array_to_string(IF(len(telling) > 0, telling, words)[1:3], ' ') AS brief
    FROM eligible_companies
)
