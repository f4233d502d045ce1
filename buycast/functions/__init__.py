"""Column expressions: behaviour codes, calendars, hashes and scores."""
