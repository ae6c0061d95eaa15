"""Example user code and parameter files that the library loads by path."""
