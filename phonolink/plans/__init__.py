"""End-to-end jobs that validate arguments, read input files, apply operators and write results."""
