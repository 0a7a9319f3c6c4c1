"""Column expressions for time arithmetic, timestamp parsing, report labels and numeric operations."""
