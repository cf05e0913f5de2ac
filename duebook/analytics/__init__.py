"""Reports for credit control, cash planning and reconciliation."""
