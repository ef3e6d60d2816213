SELECT file_path, line_no, reason FROM (@_telemetry_judged@) WHERE reason IS NOT NULL
