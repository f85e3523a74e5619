"""Where the tests find their tables."""

import os

import pytest


def data_root() -> str:
    """The folder that the environment variable TEST_DATA_DIR names."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set", allow_module_level=True)
    return root
