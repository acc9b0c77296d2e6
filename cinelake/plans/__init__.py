"""The project's jobs, each a composition of DataFrame transformations."""
