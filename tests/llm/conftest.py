import pytest

from linkrank.llm.frames import BROADCAST_BYTES_SETTING
from linkrank.session import session_settings


@pytest.fixture
def as_if_huge(spark, as_if_large):
    """Force the huge-table code paths on small tables: never broadcast data that grows with the corpus."""
    with session_settings(spark, {BROADCAST_BYTES_SETTING: "-1"}):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
