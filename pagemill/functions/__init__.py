"""Column functions and per-row helpers shared by the jobs."""
