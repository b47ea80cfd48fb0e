"""Test suite for the library. All rows built by the tests are synthetic."""
