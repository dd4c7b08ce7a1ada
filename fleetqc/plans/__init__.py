"""Named jobs: each reads the fleet tables of a folder and returns a DataFrame."""
