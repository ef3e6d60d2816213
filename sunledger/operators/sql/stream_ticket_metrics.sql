SELECT * FROM (@ticket_metrics@)
