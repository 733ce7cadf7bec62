"""Registry of projects, their EOL definitions (stored spine queries) and their feature lookups."""
