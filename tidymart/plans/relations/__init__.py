"""Table relationships: key uniqueness, referential integrity and join key discovery."""
