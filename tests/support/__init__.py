"""Test data, assertion helpers and naive reference implementations of the library's algorithms."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
