"""Models fitted from aggregates, so that training takes a single pass over the trips."""
