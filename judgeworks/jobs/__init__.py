"""End-to-end batch jobs that read input, run operators and write the results."""
