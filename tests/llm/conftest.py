import pytest

from tests.comparison import assert_scales, watching_writes


@pytest.fixture(autouse=True)
def plans_scale():
    """Assert that every intermediate write by an operator has a scalable physical plan."""
    with watching_writes(assert_scales):
        yield
