"""Column expressions shared by the jobs: hashing, file names, ordering, checks."""
