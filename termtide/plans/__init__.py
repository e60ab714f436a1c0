"""The monthly refresh, its phases, and the jobs that repair a stored history."""
