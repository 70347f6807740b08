-- uses: yearly_pair_losses
WITH losses AS (SELECT state, calendar_year, sum(loss) AS annual_loss FROM yearly_pair_losses GROUP BY ALL)
SELECT own.*,
    count(*) FILTER (other.annual_loss >= own.annual_loss) / (count(*) + 1) AS exceedance_prob,
    (count(*) + 1) / count(*) FILTER (other.annual_loss >= own.annual_loss) AS return_period
FROM losses own JOIN losses other USING (state) GROUP BY ALL
