import pytest

from streamland.llm.working import WorkingTables


@pytest.fixture()
def work(spark):
    return WorkingTables(spark, "test")


@pytest.fixture()
def documents(spark):
    """Rows made up for the tests: (doc_id, text) with columns whose names operators use themselves."""
    def build(texts):
        rows = [(i, text, "en", i, None) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, part long, row string").repartition(3)
    return build
