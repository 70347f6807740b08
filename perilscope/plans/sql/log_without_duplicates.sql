-- uses: budget_log, duplicate_report_groups
-- One raw row for each disaster of which the budget run keeps a report.
SELECT event_id, country, disaster_group, disaster_type, location, start_year, start_month, start_day,
    total_deaths, total_affected, total_damage_000_us
FROM budget_log LEFT JOIN duplicate_report_groups USING (event_id)
QUALIFY row_number() OVER (
    PARTITION BY coalesce(group_id, event_id)
    ORDER BY event_id, entered_at DESC, damage DESC, start_year DESC, state DESC, disaster_type DESC
) = 1
