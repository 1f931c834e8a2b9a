"""Multi-step plans: the cleaning job, reports, analysis, merges, estimates, matching."""
