"""DataFrame-to-DataFrame operators over the building table."""
