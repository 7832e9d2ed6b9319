"""End-to-end warehouse jobs: full builds, quality-gated runs, dashboard exports and incremental refreshes."""
