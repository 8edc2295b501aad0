"""Load jobs and the hospital table mappings they run."""
