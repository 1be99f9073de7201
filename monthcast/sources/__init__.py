"""Reading the raw feed, building the keyed panel, and file sinks."""
