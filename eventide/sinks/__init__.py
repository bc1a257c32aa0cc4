"""Writers: text and JSON files, message topics and keyed tables."""
