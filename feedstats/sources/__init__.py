"""Reading and writing the feed's tables, topic and versioned outputs."""
