"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqlake.llm.tables import SCHEMAS

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "_block _carried _counts _cuts _node _p _route _site a.b base_failed bytes component_id copies "
    "copy entropy first form held_out host ids is_anchor is_first is_query KEPT key n n_words node "
    "offset output part Path position rank repeats risk row Row_ rule scale score sequence_id "
    "shard size slot source_size stratum target vector verdict worst_rule"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "no break here \x1c\x85 ÄÖÜ İ",
    "日本語 😀😀 é\x00",
    "12 345 ### |<>|",
]


def table(
    spark: SparkSession,
    schema: str,
    rows: Iterable[tuple],
    extra: Iterable[str] = CONFLICTING_COLUMN_NAMES,
) -> DataFrame:
    """Build a DataFrame from null-padded rows, adding each `extra` column not in the schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("extra") for name in extra if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(3).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, SCHEMAS["documents"], rows)


def read_input_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def run_duckdb_query(tables_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def spark_hash(*values: bytes) -> int:
    """Compute Spark's `xxhash64` of values encoded as little-endian bytes."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest - (digest >> 63 << 64)


def random_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnopé") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
