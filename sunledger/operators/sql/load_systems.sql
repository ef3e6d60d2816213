SELECT system_id, system_public_name, site_location, dc_capacity_kw, first_timestamp, last_timestamp, years, qa_status FROM sites
