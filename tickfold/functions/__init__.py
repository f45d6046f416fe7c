"""Column-level helpers: strict dates, calendar flags and seeded hashing."""
