"""Table specs, and readers and writers for the tables they define."""
