SELECT * FROM (@compliance_report@)
