SELECT system_id, year, month, uptime_status, energy_status FROM (@compliance_summary@) WHERE overall_status = 'BREACH'
