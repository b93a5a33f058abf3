"""DataFrame operators: keyed rows, dedup, cells, sorting, unions, positions and reports."""
