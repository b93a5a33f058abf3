"""Load jobs and their reproducible runs."""
