"""Ready-made jobs: each reads the raw tables and returns one result."""
