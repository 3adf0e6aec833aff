"""End-to-end runs and jobs that store their results."""
