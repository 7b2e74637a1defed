import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the text of each sample document, keyed by doc_id."""
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


@pytest.fixture
def run_job(spark, tmp_path):
    """Return a function that writes a DataFrame as the input table and runs a job on it."""

    def run(job, df, name="documents"):
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return job(spark, str(tmp_path))

    return run
