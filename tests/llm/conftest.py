import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.llm.vocabulary import read_ranks
from tests.llm.corpora import SCHEMA, rows


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that creates a DataFrame of documents."""
    return lambda documents: frame(rows(documents), SCHEMA).coalesce(2)


@pytest.fixture(scope="session")
def corpus_folder(spark, tmp_path_factory):
    """Return a function that writes documents and benchmark items to a new folder."""

    def write_corpus(documents, items=()) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        tables = {
            "documents": (rows(documents), SCHEMA),
            "benchmark": (items, "item_id long, text string"),
        }
        for name, (records, ddl) in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            table = pa.Table.from_pylist(
                [dict(zip(schema.names, record, strict=True)) for record in records],
                schema,
            )
            pq.write_table(table, folder / f"{name}.parquet")
        return str(folder)

    return write_corpus


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks()
