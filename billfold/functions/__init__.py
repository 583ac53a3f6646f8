"""Column expressions that use only built-in Spark functions, so they run inside the JVM.

Columns are immutable and slow to construct from Python, so frequently used builders are cached.
"""
