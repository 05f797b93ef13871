"""Column expressions shared by the jobs: text, dates, numbers and keys."""
