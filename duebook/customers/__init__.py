"""The customer master: its two sources, how they are merged, and its parent hierarchy."""
