"""End-to-end batch jobs that read files, apply operators and write or return the result."""
