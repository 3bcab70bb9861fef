import numpy as np
import pyarrow as pa
import pytest

from desklake.llm.parcels import FAN_OUT_CONF, ShuffleRoute
from tests.support import rows, settings


@pytest.mark.parametrize("fan_out, widths", [(4, [16, 4, 1]), (50, [1])])
def test_routes_each_record_to_its_destination_exactly_once(spark, fan_out, widths):
    with settings(spark, {FAN_OUT_CONF: str(fan_out)}):
        route = ShuffleRoute.to(spark, 50, [("value", "<i8")])
    assert route.widths() == widths

    def pack_records(batches):
        for batch in batches:
            records = np.zeros(len(batch), route.record)
            records["value"] = batch["id"].to_numpy()
            records["to"] = records["value"] % 50
            yield route.post(records)

    def unpack_records(blocks):
        return pa.table(
            {
                "address": blocks["address"][:1],
                "values": [np.sort(route.opened(blocks)["value"])],
            }
        )

    packed_df = spark.range(0, 3000, numPartitions=5).mapInArrow(
        pack_records, route.SCHEMA
    )
    assert packed_df.count() == 5 * fan_out
    unpacked_df = route.deliver(packed_df).applyInArrow(
        unpack_records, "address long, values array<long>"
    )
    assert dict(rows(unpacked_df)) == {
        destination: list(range(destination, 3000, 50)) for destination in range(50)
    }
