"""DataFrame-to-DataFrame operators of the platform."""
