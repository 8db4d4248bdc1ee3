"""End-to-end batch jobs that write their results under a given path."""
