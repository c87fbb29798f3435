"""End-to-end jobs that read input and write results, for any design and cutoffs."""
