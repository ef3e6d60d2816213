"""DataFrame-to-DataFrame operators: compliance, fleet, site, incidents, audits, ingest, analytics."""
