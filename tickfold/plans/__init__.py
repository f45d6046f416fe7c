"""Multi-step plans: the portfolio replay and the jobs built on it."""
