"""Raw extract layouts, CSV staging loads and table reads and writes."""
