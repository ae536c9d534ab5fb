"""Tests of the screening library."""
