"""Outbound text files: the delta feeds and the daily full reports."""
