"""Post-load spot checks: row counts, totals and suspect rows."""
