"""Column expressions shared by the jobs: tokenising, strict parsing, dates."""
