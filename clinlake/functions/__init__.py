"""Column expressions shared by the jobs: text clean-up, time parsing, keys."""
