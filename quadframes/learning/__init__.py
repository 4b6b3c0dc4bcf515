"""Models for graph completion and cleaning, stored as tables so they need not fit in memory."""
