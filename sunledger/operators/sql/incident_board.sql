SELECT ticket_id, system_id, created_at, severity, category, status,
    round_even((epoch_us(responded_at) - epoch_us(created_at)) / 3.6e9, 1) AS response_hrs,
    round_even((epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9, 1) AS resolution_hrs
FROM incidents WHERE severity IN ('P1', 'P2')
ORDER BY created_at DESC, ticket_id
