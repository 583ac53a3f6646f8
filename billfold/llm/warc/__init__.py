"""Read web archives (WARC, ISO 28500) and derive metadata and text records from them."""
