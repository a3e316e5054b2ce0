"""Column expressions and per-row helpers for the site's text formats."""
