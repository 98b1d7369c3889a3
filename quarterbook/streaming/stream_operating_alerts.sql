-- uses: operating_alerts
-- Each company's latest alerts once all periods have arrived.
SELECT * FROM operating_alerts
QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY report_period DESC) = 1
