import pytest

from clickweave.llm.session import configure


@pytest.fixture(autouse=True)
def configured(spark):
    configure(spark)
