"""Built-in reports. Most take a ``StarSchema``, so they run on gold tables or on bronze rows."""
