"""Test suite for the library. Enables pytest assertion rewriting in the shared helpers for detailed failure output."""

import pytest

pytest.register_assert_rewrite("tests.rows")
