"""Derive receivable items, settlements and balances from ledger lines, and maintain their master tables."""
