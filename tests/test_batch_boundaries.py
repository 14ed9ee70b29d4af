"""With in-order input and a fixed clock, the alerts table does not depend on batch boundaries."""

import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gustline.streaming.alerts import AlertsSink, alerts_table, read_alerts

from .records import topic

AS_OF = dt.datetime(2026, 3, 2, 0, 0, 0)
T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

messages = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.sampled_from(["x", "y"]),
        st.sampled_from(["Severe", "Moderate", "Minor", None]),
        st.sampled_from(["Take cover", None]),
    ),
    min_size=4,
    max_size=12,
)


def _value(i, alert_id, city, severity, instruction):
    # Made-up alert messages for the test, one poll per hour.
    fetched = (T0 + dt.timedelta(hours=i)).strftime("%Y-%m-%dT%H:%M:%S.000001")
    return json.dumps(
        {"city": city, "fetched_at": fetched, "id": alert_id, "event": "Storm", "severity": severity, "instruction": instruction,
         "effective": "2026-03-01T00:00:00Z", "expires": "2026-03-01T12:00:00Z"}
    )


def _run(spark, folder, records, cuts):
    table = alerts_table(spark, folder)
    sink = AlertsSink(table, F.lit(AS_OF).cast("timestamp"))
    bounds = [0] + cuts + [records.count()]
    for batch_id, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        sink(records.where((F.col("offset") >= lo) & (F.col("offset") < hi)), batch_id)
    return sorted(read_alerts(table).collect(), key=lambda r: r["alert_id"])


@settings(max_examples=3, deadline=None)
@given(messages, st.data())
def test_table_is_the_same_however_the_input_is_cut(spark, tmp_path_factory, msgs, data):
    values = [_value(i, *m) for i, m in enumerate(msgs)]
    records = topic(spark, values, keys=["k"] * len(values)).persist()
    cuts = sorted(data.draw(st.sets(st.integers(1, len(values) - 1), max_size=3)))
    whole = _run(spark, str(tmp_path_factory.mktemp("whole")), records, [])
    cut = _run(spark, str(tmp_path_factory.mktemp("cut")), records, cuts)
    records.unpersist()
    assert whole == cut
