"""Test that bundling preserves every row and reduces the state size of the alert join."""

from datetime import UTC, datetime

from riskflow.sources.tables import SCHEMAS, Tables
from riskflow.streaming.bundles import bundle_rows
from riskflow.streaming.monitoring import FlipAlerts
from tests.support import make_df, collect_sorted_tuples


def test_bundling_preserves_rows_and_limits_bundle_size(spark):
    timestamp = datetime(2024, 3, 31, 12, 0, 0, 1, UTC)
    rows = [(7, 0, n, "run", timestamp) for n in range(250)] + [
        (7, 1, 0, None, None)
    ] * 2
    rows += [(2**63 - 1 - n, 0, n, "", timestamp) for n in range(2000)]
    input_df = make_df(
        spark, rows, "id long, label int, n long, name string, at timestamp"
    )
    bundles_df = bundle_rows(input_df, ["id", "label"], "members", size=100)
    assert collect_sorted_tuples(
        bundles_df.selectExpr("id", "label", "inline(members)")
    ) == collect_sorted_tuples(input_df)
    assert bundles_df.selectExpr("max(size(members))").first()[0] == 100


def test_alert_join_state_scales_with_applications_not_records(spark, tmp_path):
    # Synthetic score log for 50 audited applications, skewed so that one has most of the records.
    score_records = [
        {"score_id": n, "application_id": n % 50 * (n < 500)} for n in range(5000)
    ]
    tables = {
        "score_log": [record | {"fraud_bool": 0} for record in score_records],
        "trusted_labels": [{"application_id": n, "fraud_bool": 1} for n in range(50)],
    }
    source = Tables(spark, str(tmp_path))
    job = FlipAlerts(spark, str(tmp_path / "job"))
    for name, rows in tables.items():
        make_df(spark, rows, SCHEMAS[name]).write.parquet(source.path(name))
    query = job.start(job.interleave(*map(source.stream, tables)))
    query.awaitTermination()

    alerts = collect_sorted_tuples(
        job.read("alerts"), "score_id", "application_id", "kind"
    )
    assert alerts == [(*record.values(), "hidden_fraud") for record in score_records]
    (join_operator,) = (
        op for op in query.lastProgress.stateOperators if "Join" in op.operatorName
    )
    assert 100 <= join_operator.numRowsUpdated <= 110
