"""Batch builds that write marts: rollups, directory, catalog, exclusions, export."""
