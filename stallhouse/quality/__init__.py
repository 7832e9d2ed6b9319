"""Data quality: checks that gate a run, quarantine for rows that would fail them, and source audits."""
