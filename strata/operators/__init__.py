"""Generic DataFrame operators; each takes column names as arguments."""
