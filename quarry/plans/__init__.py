"""End-to-end jobs: each reads tables from a folder and returns or writes a result."""
