import pyarrow as pa
import pyarrow.compute as pc
import pytest

from stopwise.llm.batches import BATCH_BYTES_SETTING, limit_arrow_batch_size


@pytest.fixture
def untuned(spark):
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield spark
    spark.conf.unset(BATCH_BYTES_SETTING)


def test_limits_arrow_batch_size_without_splitting_oversized_text(untuned):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [pc.binary_length(batch["text"]).to_pylist()]}
            )

    limit_arrow_batch_size(untuned)
    texts = untuned.range(0, 100, 1, 1).selectExpr(
        "repeat('x', if(id = 50, 3000000, 50000)) text"
    )
    batches = [
        row.lengths
        for row in texts.mapInArrow(get_text_lengths, "lengths array<long>").collect()
    ]
    assert sum(batches, []) == [50_000] * 50 + [3_000_000] + [50_000] * 49
    assert max(sum(lengths[:-1]) for lengths in batches) <= 1 << 20


def test_preserves_user_configured_batch_size(untuned):
    untuned.conf.set(BATCH_BYTES_SETTING, "8m")
    limit_arrow_batch_size(untuned)
    assert untuned.conf.get(BATCH_BYTES_SETTING) == "8m"
