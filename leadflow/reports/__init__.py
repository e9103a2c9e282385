"""Sales and marketing reports: post performance, lead prioritization and change history."""
