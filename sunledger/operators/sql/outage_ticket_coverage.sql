SELECT e.system_id, e.episode_start, e.next_online, count(t.created_at) AS tickets, min(t.created_at) AS first_ticket_at,
    date_diff('microsecond', e.episode_start, min(t.created_at)) / 3.6e9 AS hours_to_ticket,
    date_diff('microsecond', e.episode_start, min(t.responded_at)) / 3.6e9 AS hours_to_response
FROM (@outage_episodes@) e
LEFT JOIN (SELECT DISTINCT * FROM incidents) t
    ON t.system_id = e.system_id AND t.created_at >= e.episode_start
    AND (e.next_online IS NULL OR t.created_at < e.next_online)
GROUP BY e.system_id, e.episode_start, e.next_online
