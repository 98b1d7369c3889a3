-- The delivered num rows renamed, trimmed and typed.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(report_date, '[0-9]{8}') AND report_date >= '0001'
        THEN try_strptime(report_date, '%Y%m%d')::DATE END AS report_date,
    CASE WHEN regexp_full_match(reported_value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(reported_value AS DOUBLE)) THEN try_cast(reported_value AS DOUBLE) END AS reported_value
)
FROM (
    SELECT
        regexp_replace(adsh, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS filing_id,
        regexp_replace(tag, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS financial_tag,
        regexp_replace(version, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS taxonomy_version,
        regexp_replace(ddate, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS report_date,
        qtrs AS quarters,
        regexp_replace(uom, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS unit,
        regexp_replace(segments, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS segment,
        regexp_replace(coreg, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS co_registrant,
        regexp_replace(value, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS reported_value,
        regexp_replace(footnote, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS footnote,
        quarter
    FROM raw_num
)
