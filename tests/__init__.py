"""Tests for the library. All rows that the tests build are synthetic."""
