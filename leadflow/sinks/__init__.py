"""Output sinks: Parquet tables, the warehouse and the CRM request outbox."""
