"""Writers: staging replacement, batch-replacing appends and committed state."""
