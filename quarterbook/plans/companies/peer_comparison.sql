-- uses: company_history_display
-- Each request's focus beside its peer.
WITH cards AS (
    SELECT * EXCLUDE (operating_cash_flow, fcf_or_zero) REPLACE (report_period::VARCHAR AS report_period)
    FROM company_history_display
    QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY report_period DESC) = 1
), cells AS (
    FROM cards UNPIVOT INCLUDE NULLS (shown FOR metric IN (COLUMNS(* EXCLUDE company_name)))
), pairs AS (
    SELECT request_id, focus_name, company_name AS peer_name
    FROM peer_requests request JOIN cards ON company_name != focus_name
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY company_name IS DISTINCT FROM request.peer_name, company_name != 'QUORVANDEL SYSTEMS INC',
            company_name != 'HALDRIMOVE CORP', company_name
    ) = 1
)
SELECT request_id, focus.metric, focus_name, peer_name, focus.shown AS focus_value, peer.shown AS peer_value
FROM pairs
JOIN cells focus ON focus.company_name = focus_name
JOIN cells peer ON peer.company_name = peer_name AND peer.metric = focus.metric
