"""Identity resolution: find and merge customer accounts that belong to the same person."""
