"""DataFrame-level operators; every function returns a lazy ``DataFrame``."""
