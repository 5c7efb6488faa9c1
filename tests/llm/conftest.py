import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Make a documents table of (doc_id, text) rows, dealt over several partitions."""
    def make(rows, lang="en", partitions=3):
        full = [(i, t, lang, "made", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, DOCS).repartition(partitions)
    return make


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)
