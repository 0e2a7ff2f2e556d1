"""Column expressions shared by the jobs: strict field parsing, calendar days, report text."""
