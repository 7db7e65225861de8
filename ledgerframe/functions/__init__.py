"""Column expressions shared by the jobs: exact money, means, ages, UUIDs, geodesy."""
