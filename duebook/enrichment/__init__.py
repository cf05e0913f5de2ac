"""Enrich the master tables with values derived from one another: customer activity, accounting dates and due dates."""
