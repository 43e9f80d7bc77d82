"""End-to-end jobs that take their inputs and output paths as arguments and write their results."""
