"""Source tables, partition names and partition scans."""
