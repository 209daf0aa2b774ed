"""Table writes and the jobs that chain sources, operators and checks."""
