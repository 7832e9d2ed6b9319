"""Analytics for seller account managers: outreach prioritization, peer comparison and problem diagnosis."""
