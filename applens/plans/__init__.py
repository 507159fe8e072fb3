"""Composed plans: the dashboard's chart reports, its page values and batch bundle."""
