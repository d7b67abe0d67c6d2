"""Composed jobs: the governed-read platform and the named jobs that run
the operators over a folder of tables."""
