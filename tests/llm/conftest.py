import pytest


@pytest.fixture()
def docs(spark):
    """Small document tables: texts by position, with an extra column of a clashing name."""
    def make(texts, **columns):
        rows = [(i, t, "en", f"s{i % 2}", *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        kinds = "".join(f", {k} string" for k in columns)
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string" + kinds)
    return make
