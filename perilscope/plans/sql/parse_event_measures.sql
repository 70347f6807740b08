-- uses: parsed_log
SELECT event_id, damage AS total_damage_usd, deaths AS total_deaths, affected AS total_affected,
    (list_count([total_damage_000_us, parsed_log.total_deaths, parsed_log.total_affected])
        - list_count([damage, deaths, affected]))::INT AS unreadable
FROM parsed_log
