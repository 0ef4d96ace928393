import pytest
from pyspark.sql import DataFrame


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes DataFrames, keyed by table name, to a new corpus directory."""

    def write_corpus(**tables: DataFrame) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(str(corpus_dir / f"{name}.parquet"))
        return str(corpus_dir)

    return write_corpus
