SELECT
    i.ticket_id, i.system_id, i.created_at,
    coalesce(epoch_us(i.responded_at) - epoch_us(i.created_at) > c.response_time_hrs * 3600000000, false) AS response_breach,
    coalesce(epoch_us(i.resolved_at) - epoch_us(i.created_at) > c.resolution_time_hrs * 3600000000, false) AS resolution_breach,
    (epoch_us(i.responded_at) - epoch_us(i.created_at)) / 3.6e9 AS response_hrs,
    (epoch_us(i.resolved_at) - epoch_us(i.created_at)) / 3.6e9 AS resolution_hrs
FROM incidents i JOIN contracts c ON i.system_id = c.system_id
