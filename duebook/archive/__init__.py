"""Backup and restore of the master tables using dated snapshots or text dumps."""
