"""DataFrame-to-DataFrame operators; every one is lazy and collects nothing."""
