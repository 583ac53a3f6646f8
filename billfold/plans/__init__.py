"""The layers between extraction and reporting: silver tables, the gold star schema and its checks."""
