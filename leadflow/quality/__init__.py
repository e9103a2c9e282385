"""Data quality and reconciliation checks for the export, the post sheet, the warehouse and the CRM."""
