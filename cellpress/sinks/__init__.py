"""The cell store: staging, publishing and reading cell tables."""
