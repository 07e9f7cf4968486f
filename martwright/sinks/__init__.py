"""Output writers. New rows are always staged first and then published atomically."""
