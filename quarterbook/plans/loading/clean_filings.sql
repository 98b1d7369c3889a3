-- The delivered sub rows renamed, trimmed and typed.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(report_period, '[0-9]{8}') AND report_period >= '0001'
        THEN try_strptime(report_period, '%Y%m%d')::DATE END AS report_period,
    CASE WHEN regexp_full_match(fiscal_year, '[+-]?[0-9]+') THEN try_cast(fiscal_year AS INTEGER) END AS fiscal_year,
    CASE WHEN regexp_full_match(filing_date, '[0-9]{8}') AND filing_date >= '0001'
        THEN try_strptime(filing_date, '%Y%m%d')::DATE END AS filing_date,
    CASE WHEN regexp_full_match(accepted, '[0-9]{4}(-[0-9]{2}){2} [0-9]{2}(:[0-9]{2}){2}') AND accepted >= '0001'
        THEN try_strptime(accepted, '%Y-%m-%d %H:%M:%S') END AS accepted
)
FROM (
    SELECT
        regexp_replace(adsh, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS filing_id,
        cik AS company_id,
        regexp_replace(name, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS company_name,
        sic AS sic_code,
        regexp_replace(countryba, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS country,
        regexp_replace(stprba, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS state,
        regexp_replace(cityba, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS city,
        regexp_replace(zipba, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS zip_code,
        regexp_replace(bas1, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS address_line1,
        regexp_replace(bas2, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS address_line2,
        regexp_replace(period, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS report_period,
        regexp_replace(fy, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS fiscal_year,
        regexp_replace(fp, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS fiscal_period,
        regexp_replace(filed, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS filing_date,
        regexp_replace(form, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS form_type,
        regexp_replace(accepted, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS accepted,
        regexp_replace(countryinc, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS countryinc,
        regexp_replace(stprinc, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS stprinc,
        quarter
    FROM raw_sub
)
