"""Jobs that load staged and imported rows into the target tables while enforcing constraints."""
