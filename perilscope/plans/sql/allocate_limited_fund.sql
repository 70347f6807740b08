-- uses: unstamped_budget
WITH needs AS (
    SELECT state, disaster_type, composite_prob, recommended_budget, sum(recommended_budget) OVER () / 2 AS fund
    FROM unstamped_budget WHERE recommended_budget > 0
), marked AS (
    SELECT own.*,
        sum(least(other.recommended_budget, own.recommended_budget / own.composite_prob * other.composite_prob))
            <= any_value(own.fund) AS in_full
    FROM needs own, needs other GROUP BY ALL
), level AS (
    SELECT (max(fund) - sum(recommended_budget * in_full::INT)) / sum(composite_prob) FILTER (NOT in_full) AS t
    FROM marked
)
SELECT needs.* EXCLUDE (fund), least(recommended_budget, t * composite_prob) AS allocation,
    allocation / recommended_budget AS funded_share
FROM needs, level
