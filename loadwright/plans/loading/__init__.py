"""Jobs that load delivered records into tables: appends, replays and merges."""
