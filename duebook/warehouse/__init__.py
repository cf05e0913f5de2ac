"""Replicas of the master tables for the reporting warehouse and dashboards."""
