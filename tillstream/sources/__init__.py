"""Event sources: file streams, stored tables, rate source ticks and replays."""
