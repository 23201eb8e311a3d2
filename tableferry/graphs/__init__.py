"""Graph algorithms for traversing row-level and table-level references to any depth."""
