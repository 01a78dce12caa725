"""Long-running streaming jobs that update the warehouse in micro-batches."""
