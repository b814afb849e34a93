import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs."""

    def build(rows, columns="doc_id long, text string"):
        return spark.createDataFrame(rows, columns)

    return build


@pytest.fixture()
def tables(spark, tmp_path):
    """Write small tables to a folder, as the queries read them."""

    def write(**frames):
        for name, frame in frames.items():
            frame.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write
