"""DataFrame-in, DataFrame-out operators that are storage-agnostic and never modify their input."""
