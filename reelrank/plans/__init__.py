"""End-to-end jobs that take input tables and an output folder and can be rerun after an interruption."""
