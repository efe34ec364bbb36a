"""Jobs: each reads a snapshot folder and returns one result DataFrame."""
