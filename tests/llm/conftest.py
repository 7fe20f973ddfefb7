import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a table of documents from texts; ids count from 0, and a column clashes with inner names."""

    def make(texts, **columns):
        rows = [(i, t, *(v[i] for v in columns.values()), "x") for i, t in enumerate(texts)]
        types = ", ".join(f"{c} string" for c in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{', ' * bool(types)}{types}, size string")

    return make
