import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from millwright.llm.texts import (
    BATCH_BYTES,
    BATCH_BYTES_CONF,
    apply_sliced_udf,
    limit_arrow_batch_size,
    iter_slices,
)


def test_slices_contain_each_row_once_without_splitting():
    texts = ["a" * 3000, None, "", "b" * 50_000, "c", "c"] * 5
    parts = [part.to_pylist() for (part,) in iter_slices(pa.array(texts), limit=4096)]
    assert [text for part in parts for text in part] == texts
    assert all(sum(len(text or "") for text in part[:-1]) <= 4096 for part in parts)
    assert not list(iter_slices(pa.array([], pa.string())))


def test_arrow_batch_size_is_limited_without_truncating_text(spark):
    def measure_batch(texts):
        lengths = pc.binary_length(texts).to_pylist()
        return pa.array(
            [{"own": length, "ahead_of_last": sum(lengths[:-1])} for length in lengths]
        )

    session = spark.newSession()
    limit_arrow_batch_size(session)
    lengths = [BATCH_BYTES // 3] * 8 + [2 * BATCH_BYTES, 0]
    docs = session.range(0, len(lengths), 1, 1).select(
        F.repeat(F.lit("x"), F.lit(lengths)[F.col("id")]).alias("text")
    )
    sizes_col = apply_sliced_udf(
        measure_batch,
        "struct<own: bigint, ahead_of_last: bigint>",
        F.col("text"),
        limit=2**30,
    )
    rows = [row for (row,) in docs.select(sizes_col).collect()]
    assert [row["own"] for row in rows] == lengths
    assert max(row["ahead_of_last"] for row in rows) <= BATCH_BYTES


def test_existing_session_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONF, "12345678")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONF) == "12345678"
