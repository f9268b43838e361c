import pyarrow as pa

from cellsieve.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    configure_arrow_batch_size,
)


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    def compute_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    session = spark.newSession()
    configure_arrow_batch_size(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    sizes = [
        row.size
        for row in texts_df.mapInArrow(compute_batch_sizes, "size bigint").collect()
    ]
    assert sum(sizes) == 200 * 100_000 and max(sizes) <= BATCH_BYTES + 100_000


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "16m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "16m"
