"""Parse stored search pages into price snapshots and maintain the hotel dimension."""
