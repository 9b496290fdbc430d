"""Transaction monitoring logic implemented as DataFrame transformations."""
