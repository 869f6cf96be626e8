"""Query plans for the domain tables: DataFrame transformations that don't write to storage."""
