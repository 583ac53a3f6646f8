"""Generic DataFrame operators, designed so that no single key or group has to fit in one task."""
