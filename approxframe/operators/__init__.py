"""DataFrame operators: samplers, aggregates, sketches and time windows."""
