"""Native column expressions used across the package."""
