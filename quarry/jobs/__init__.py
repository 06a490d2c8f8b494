"""Command-line batch jobs; see ``python -m quarry.jobs --help``."""
