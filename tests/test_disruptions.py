import json
from statistics import fmean

from stopwise.plans import models
from tests.compare import assert_same_rows, records, run_sql
from tests.made_up import MIDNIGHT, at, update, write_tables

HOUR, DAY = 3600, 86_400


def test_classifies_unambiguous_sample_cases(spark, larger_sample_dir, tmp_path):
    actual = models.detect_unannounced_disruptions(
        spark, larger_sample_dir, str(tmp_path)
    )
    expected = []
    for table_name in ("trip_updates", "daylong_updates"):
        sql = models.CLEAR_HOURS_SQL.replace("trip_updates", table_name)
        expected += records(run_sql(sql, larger_sample_dir))
    assert_same_rows(
        actual.drop("flagged"), [list(row.values())[:6] for row in expected]
    )
    flagged_keys = {
        tuple(row.values())[:3] for row in records(actual) if row["flagged"]
    }
    flag_rates = {
        case: fmean(
            tuple(row.values())[:3] in flagged_keys for row in expected if row[case]
        )
        for case in ("late", "sparse", "normal", "covered")
    }
    assert flag_rates == {"late": 1, "sparse": 1, "normal": 0, "covered": 0}
    scores = json.loads((tmp_path / "scores.json").read_text())
    assert scores == {"late_flagged": 1, "sparse_flagged": 1, "normal_flagged": 0}


def test_detects_outages_and_extreme_delays_but_ignores_regular_service_gaps(
    spark, tmp_path
):
    wednesday = MIDNIGHT - 5 * DAY
    # Routes run every five minutes, 06:00-20:00 on weekdays. These are Wednesday's outage hours.
    outage_hours = {
        "early stop": range(12, 20),
        "late start": range(6, 12),
        "missing day": range(24),
        "announced": range(9, 12),
        "announced too late": range(9, 12),
        "very late": (),
        "calm": (),
    }
    rows = []
    for arrival in range(MIDNIGHT - 21 * DAY, MIDNIGHT, 300):
        hour, is_weekday = (arrival - wednesday) // HOUR, at(arrival).weekday() < 5
        active_routes = [
            r
            for r in outage_hours
            if is_weekday and 6 <= hour % 24 < 20 and hour not in outage_hours[r]
        ]
        # Simulate a collector outage from 09:30 to 12:30 on Thursday.
        for route in (
            []
            if 33.5 <= (arrival - wednesday) / HOUR < 36.5
            else [*active_routes, "all night"]
        ):
            delay = 13 * HOUR * (route == "very late" and hour in (8, 9))
            time_fields = {
                "arrival_time": arrival,
                "arrival_delay": delay,
                "fetched_at": at(arrival),
            }
            rows.append(
                update(trip_id=f"{route}{arrival}", route_id=route, **time_fields)
            )

    def wednesday_at(hour: float):
        return at(wednesday + hour * HOUR)

    spans = [
        ("a", "announced", wednesday_at(9.9), wednesday_at(10.5)),
        ("b", "announced too late", wednesday_at(11), wednesday_at(13)),
        ("c", None, wednesday_at(0), wednesday_at(23)),
    ]
    alerts = [("a", "STRIKE", "DETOUR", None, None, "announced", wednesday_at(11))]
    input_dir = write_tables(
        tmp_path, {"trip_updates": rows, "alerts": alerts, "alert_spans": spans}
    )
    models.detect_unannounced_disruptions(spark, input_dir, f"{input_dir}/out")
    disruptions = spark.read.parquet(f"{input_dir}/out/spells")
    assert_same_rows(
        disruptions.select("route_id", "started_at", "ended_at", "symptom"),
        [
            ("early stop", wednesday_at(12), wednesday_at(20), "headway"),
            ("late start", wednesday_at(6), wednesday_at(12), "headway"),
            ("missing day", wednesday_at(6), wednesday_at(20), "headway"),
            ("announced too late", wednesday_at(9), wednesday_at(11), "headway"),
            ("very late", wednesday_at(8), wednesday_at(10), "delay"),
        ],
    )
    baselines = spark.read.parquet(f"{input_dir}/out/norms").where(
        "route_id = 'calm' AND hour_of_day = 8"
    )
    assert_same_rows(
        baselines.select("day_type", "usual_calls", "usual_delay", "usual_headway"),
        [
            ("weekday", 12, 0, 300),
            ("saturday", 0, None, None),
            ("sunday", 0, None, None),
        ],
    )
