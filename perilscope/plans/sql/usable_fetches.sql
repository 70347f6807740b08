-- uses: forecast_24h
SELECT * FROM forecast_payloads WHERE fetch_id IN (SELECT fetch_id FROM forecast_24h WHERE status = 'ok')
