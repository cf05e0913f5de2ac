"""Orchestration across all master tables: the nightly run and the journal used to resume it."""
