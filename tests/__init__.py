"""Tests for the climalert library."""

import pytest

pytest.register_assert_rewrite("tests.support")
