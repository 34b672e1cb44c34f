"""Checks that run on the input tables before the jobs start."""
