"""Sources of dump lines: XML files (plain or compressed), captured line tables, JSON Lines."""
