"""File readers and utilities for creating, replacing and modifying tables."""
