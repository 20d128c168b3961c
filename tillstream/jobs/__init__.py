"""End-to-end jobs that read their input, write their results and are safe to rerun."""
