"""Column expressions shared by the jobs: dates as written, stripping, numbers, point-in-time lookups."""
