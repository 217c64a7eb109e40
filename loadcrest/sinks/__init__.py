"""Writers for named text files and SQLite databases, and the store that publishes a job's outputs atomically."""
